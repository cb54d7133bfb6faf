-- uses: polls
SELECT server_id, polled_at, sum(len(list_filter(files, lambda f: f.is_dir IS NOT TRUE)))::BIGINT AS queue_depth
FROM polls
WHERE files IS NOT NULL
GROUP BY server_id, polled_at
