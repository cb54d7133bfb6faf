-- uses: typed_rows, known_devices
WITH complete AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY lower(name)) AS is_last
    FROM typed_rows
    WHERE name <> '' AND collection_name <> '' AND length(mac) >= 17
), owners AS (
    SELECT name, unnest(macs) AS mac FROM known_devices
)
SELECT row_no, NULL::BIGINT AS matched_id, 'REJECTED' AS action FROM typed_rows ANTI JOIN complete USING (row_no)
UNION ALL
SELECT row_no, NULL, 'SUPERSEDED' FROM complete WHERE NOT is_last
UNION ALL
SELECT r.row_no, d.machine_id, CASE
    WHEN d.machine_id IS NULL THEN 'NEW'
    WHEN d.machine_id::VARCHAR LIKE '20%' THEN 'REPLACE_DISCOVERED'
    WHEN EXISTS (FROM owners o WHERE o.mac = lower(r.mac) AND o.name <> d.name) THEN 'MAC_CONFLICT'
    WHEN NOT list_contains(d.macs, lower(r.mac)) THEN 'CHANGE_MAC'
    ELSE 'REINSTALL'
END
FROM complete r
LEFT JOIN known_devices d ON d.name = lower(r.name)
WHERE r.is_last
