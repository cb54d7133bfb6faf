-- uses: web_requests
WITH settings AS (SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' AS as_of),
current AS (FROM devices WHERE obsolete IS NOT TRUE),
holders AS (
    SELECT client_ip, min(machine_id) AS machine_id
    FROM (SELECT machine_id, unnest(ip_addresses) AS client_ip FROM current)
    GROUP BY client_ip
    HAVING count(DISTINCT machine_id) = 1
),
signs AS (
    SELECT machine_id, 'inventory' AS channel, time_key AS ts FROM hardware_inventory
    UNION ALL SELECT machine_id, 'message', received_at FROM site_messages WHERE kind IN ('status', 'state')
    UNION ALL SELECT machine_id, 'result', received_at FROM deployment_results
    UNION ALL SELECT machine_id, 'request', ts FROM web_requests JOIN holders USING (client_ip)
    WHERE status BETWEEN 200 AND 399
),
heard AS (
    SELECT machine_id,
           max(ts) FILTER (channel = 'inventory') AS last_inventory,
           max(ts) FILTER (channel = 'message') AS last_message,
           max(ts) FILTER (channel = 'result') AS last_result,
           max(ts) FILTER (channel = 'request') AS last_request,
           max(ts) AS last_seen
    FROM signs, settings
    WHERE ts <= as_of
    GROUP BY machine_id
)
SELECT machine_id, name, heard.* EXCLUDE (machine_id), CASE
    WHEN is_client IS NOT TRUE THEN 'NO_AGENT'
    WHEN last_seen IS NULL OR last_seen < as_of - INTERVAL 168 HOURS THEN 'SILENT'
    WHEN last_inventory IS NULL OR last_inventory < as_of - INTERVAL 720 HOURS THEN 'INVENTORY_STALE'
    ELSE 'HEALTHY'
END AS verdict
FROM current
LEFT JOIN heard USING (machine_id), settings
