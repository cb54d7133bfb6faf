-- uses: typed_rows, device_import_plan
SELECT r.row_no, c.collection_id, upper(r.name) AS rule_name, CASE
    WHEN c.collection_id IS NULL THEN 'NO_COLLECTION'
    WHEN list_contains([lower(trim(rule, ' ')) FOR rule IN c.direct_rules], lower(r.name)) THEN 'PRESENT'
    ELSE 'ADDED'
END AS outcome
FROM typed_rows r
LEFT JOIN device_collections c ON lower(trim(c.name, ' ')) = lower(r.collection_name)
WHERE r.row_no IN (
    SELECT row_no FROM device_import_plan WHERE action IN ('NEW', 'REPLACE_DISCOVERED', 'CHANGE_MAC', 'REINSTALL')
)
