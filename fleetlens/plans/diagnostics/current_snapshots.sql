-- The newest snapshot of each device.
SELECT *
FROM device_snapshots
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY collected_at DESC, snapshot_id DESC) = 1
