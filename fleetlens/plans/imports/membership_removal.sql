-- uses: typed_rows, known_devices
WITH rules AS (
    SELECT collection_id, place, rule, coalesce(
        lower(folder_name) = 'os deployment' AND lower(trim(rule, ' ')) IN (
            SELECT lower(name) FROM typed_rows WHERE name <> '' INTERSECT SELECT name FROM known_devices
        ), false) AS goes
    FROM device_collections, unnest(direct_rules) WITH ORDINALITY t(rule, place)
)
SELECT
    collection_id,
    count(*) FILTER (goes) AS rules_removed,
    count(*) FILTER (NOT goes) AS rules_left,
    string_agg(rule, ';' ORDER BY place) FILTER (NOT goes) AS remaining_rules
FROM device_collections
LEFT JOIN rules USING (collection_id)
GROUP BY collection_id
