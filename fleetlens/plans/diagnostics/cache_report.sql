-- uses: current_snapshots, packed_times
SELECT machine_id, cache_size, i.content_id, i.content_version, i.content_size, i.complete, ts AS last_referenced
FROM (SELECT machine_id, cache_size, unnest(cache_items) AS i FROM current_snapshots)
LEFT JOIN packed_times ON packed = i.last_referenced
