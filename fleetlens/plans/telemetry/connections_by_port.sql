-- uses: polls
SELECT poll_id, port, server_id, polled_at, len(
    [c FOR c IN connections IF lower(c.state) = 'established' AND c.local_address LIKE '%:' || port]
) AS established
FROM polls, unnest([80, 8530]) t(port)
WHERE connections IS NOT NULL
