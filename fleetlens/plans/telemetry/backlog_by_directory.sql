-- uses: polls
SELECT poll_id, lower(f.directory) AS directory, server_id, polled_at, count(*) AS file_count
FROM polls, unnest(files) t(f)
WHERE f.is_dir IS NOT TRUE
GROUP BY ALL
