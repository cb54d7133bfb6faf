SELECT server_id, i.db, i.table_name, i.index_name, i.fragmentation,
       if(i.fragmentation < 30, 'REORGANIZE', 'REBUILD') AS action
FROM (
    SELECT server_id, index_stats
    FROM server_polls
    WHERE index_stats IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY polled_at DESC, poll_id DESC) = 1
), unnest(index_stats) t(i)
WHERE i.index_name IS NOT NULL AND i.fragmentation > 5 AND NOT isnan(i.fragmentation)
