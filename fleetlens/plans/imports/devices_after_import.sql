-- The result of the import run without its machine_id column, as added devices may get any unused id.
-- uses: typed_rows, device_import_plan
SELECT
    d.machine_id AS previous_id,
    if(p.action = 'CHANGE_MAC', upper(r.name), d.name) AS name,
    if(p.action = 'CHANGE_MAC', r.mac, list_aggregate(d.mac_addresses, 'string_agg', ';')) AS macs,
    if(p.action = 'CHANGE_MAC', 'UPDATED', 'KEPT') AS change
FROM devices d
LEFT JOIN device_import_plan p ON p.matched_id = d.machine_id
LEFT JOIN typed_rows r USING (row_no)
WHERE p.action IS DISTINCT FROM 'REPLACE_DISCOVERED'
UNION ALL
SELECT NULL, upper(name), mac, 'ADDED'
FROM typed_rows
WHERE row_no IN (SELECT row_no FROM device_import_plan WHERE action IN ('NEW', 'REPLACE_DISCOVERED'))
