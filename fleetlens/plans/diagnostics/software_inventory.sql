-- uses: current_snapshots
SELECT machine_id, 'driver' AS kind, e.name, e.manufacturer, e.version FROM current_snapshots, unnest(drivers) t(e)
UNION ALL BY NAME
SELECT machine_id, 'security' AS kind, e.name, e.category FROM current_snapshots, unnest(security_products) t(e)
UNION ALL BY NAME
SELECT machine_id, 'program' AS kind, e.name, e.location FROM current_snapshots, unnest(programs) t(e)
UNION ALL BY NAME
SELECT machine_id, 'process' AS kind, e.name, e.pid, e.command_line FROM current_snapshots, unnest(processes) t(e)
UNION ALL BY NAME
SELECT machine_id, 'service' AS kind, e.name, e.status FROM current_snapshots, unnest(services) t(e)
