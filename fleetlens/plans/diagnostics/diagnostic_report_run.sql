-- uses: current_snapshots, certificate_inventory, cache_report, maintenance_windows, client_deployments
-- uses: client_patch_report, problem_devices, software_inventory
SELECT
    machine_id,
    machine_name || strftime(collected_at AT TIME ZONE 'UTC', '-%Y-%m-%d-%H-%M') AS report_name,
    (SELECT count(*) FROM certificate_inventory x WHERE x.machine_id = s.machine_id) AS certificates,
    (SELECT count(*) FROM cache_report x WHERE x.machine_id = s.machine_id) AS cache_items,
    (SELECT count(*) FROM maintenance_windows x WHERE x.machine_id = s.machine_id) AS windows,
    (SELECT count(*) FROM client_deployments x WHERE x.machine_id = s.machine_id) AS deployments,
    (SELECT count(*) FROM client_patch_report x WHERE x.machine_id = s.machine_id) AS patches,
    (SELECT count(*) FROM problem_devices x WHERE x.machine_id = s.machine_id) AS problems,
    (SELECT count(*) FROM software_inventory x WHERE x.machine_id = s.machine_id) AS software
FROM current_snapshots s
