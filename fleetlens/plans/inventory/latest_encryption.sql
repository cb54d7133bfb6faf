SELECT
    c.machine_id,
    coalesce(e.conversion_status, 'N/A') AS conversion_status,
    coalesce(e.method, 'N/A') AS method,
    coalesce(e.protection_status, 'N/A') AS protection_status,
    coalesce(e.version, 'N/A') AS version
FROM (SELECT DISTINCT machine_id FROM hardware_inventory WHERE kind = 'computer') c
LEFT JOIN hardware_inventory e ON e.machine_id = c.machine_id AND e.kind = 'encryption' AND lower(e.drive) = 'c:'
QUALIFY row_number() OVER (PARTITION BY c.machine_id ORDER BY e.time_key DESC NULLS LAST, e.instance_key DESC) = 1
