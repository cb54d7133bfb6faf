WITH RECURSIVE edges AS (
    SELECT DISTINCT collection_id, d.source_id
    FROM device_collections, unnest(dependencies) t(d)
    WHERE d.relationship_type IN (1, 2, 3) AND d.source_id IN (SELECT collection_id FROM device_collections)
), paths(collection_id, source_id, hops) USING KEY (collection_id, source_id) AS (
    SELECT collection_id, source_id, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.collection_id, e.source_id, p.hops + 1
    FROM paths p
    JOIN edges e ON e.collection_id = p.source_id
    ANTI JOIN recurring.paths known ON known.collection_id = p.collection_id AND known.source_id = e.source_id
)
SELECT * FROM paths
