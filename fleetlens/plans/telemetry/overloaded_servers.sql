-- uses: polls
SELECT poll_id, server_id, server_name, polled_at, threads, connection_count, CASE
    WHEN threads >= 200 AND connection_count >= 500 THEN 'both'
    WHEN threads >= 200 THEN 'threads'
    WHEN connection_count >= 500 THEN 'connections'
END AS reason
FROM polls
LEFT JOIN site_servers USING (server_id)
WHERE reason IS NOT NULL
