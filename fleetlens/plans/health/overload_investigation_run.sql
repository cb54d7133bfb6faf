-- uses: polls, web_requests
WITH marked AS (
    SELECT *, coalesce(threads >= 200 OR connection_count >= 500, false) AS overloaded FROM polls
),
runs AS (
    SELECT *,
           row_number() OVER in_order - count_if(overloaded) OVER in_order AS run,
           lead(polled_at) OVER in_order AS next_poll
    FROM marked
    WINDOW in_order AS (PARTITION BY server_id ORDER BY polled_at, poll_id)
),
episodes AS (
    SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, server_id, server_name,
           min(polled_at) AS started, last(next_poll ORDER BY polled_at, poll_id) AS ended, count(*) AS polls,
           max(threads) AS peak_threads, max(connection_count) AS peak_connections,
           max(len(list_filter(files, lambda entry: entry.is_dir IS NOT TRUE))) AS peak_queue
    FROM runs
    LEFT JOIN site_servers USING (server_id)
    WHERE overloaded
    GROUP BY server_id, server_name, run
),
traffic AS (
    SELECT first_poll_id, client_ip, uri,
           count(client_ip) OVER (PARTITION BY first_poll_id, client_ip) AS by_client,
           count(uri) OVER (PARTITION BY first_poll_id, uri) AS by_uri
    FROM episodes
    JOIN web_requests ON server = lower(server_name) AND ts >= started AND (ended IS NULL OR ts < ended)
)
SELECT episodes.*, count(by_client) AS requests, count(DISTINCT client_ip) AS clients,
       first(client_ip ORDER BY by_client DESC, client_ip) AS top_client,
       coalesce(max(by_client), 0) AS top_client_requests,
       first(uri ORDER BY by_uri DESC, uri) AS top_uri
FROM episodes
LEFT JOIN traffic USING (first_poll_id)
GROUP BY ALL
