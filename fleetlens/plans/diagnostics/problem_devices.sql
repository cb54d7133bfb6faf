-- uses: current_snapshots
SELECT machine_id, p.name, p.device_id, p.error_code, p.status
FROM current_snapshots, unnest(pnp_devices) t(p)
WHERE p.error_code IS DISTINCT FROM 0
