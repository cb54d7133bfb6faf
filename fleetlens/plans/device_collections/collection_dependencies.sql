SELECT DISTINCT
    c.collection_id,
    c.name AS collection_name,
    s.collection_id AS source_id,
    s.name AS source_name,
    MAP {1: 'Limited To', 2: 'Include', 3: 'Exclude'}[c.d.relationship_type]
        || format(' {} ({})', s.name, s.collection_id) AS relationship
FROM (SELECT collection_id, name, unnest(dependencies) AS d FROM device_collections) c
JOIN device_collections s ON s.collection_id = c.d.source_id
