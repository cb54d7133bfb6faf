-- uses: web_requests
SELECT r.*, count(d.machine_id) AS device_count, CASE WHEN device_count = 1 THEN min(d.machine_id) END AS machine_id
FROM (
    SELECT client_ip, count(*) AS requests, count(*) FILTER (status = 403) AS refused,
           max(ts) FILTER (status = 403) AS last_refused
    FROM web_requests
    WHERE client_ip IS NOT NULL
    GROUP BY client_ip
    HAVING refused > 0
) r
LEFT JOIN (SELECT DISTINCT machine_id, unnest(ip_addresses) AS address FROM devices) d ON d.address = r.client_ip
GROUP BY r.client_ip, r.requests, r.refused, r.last_refused
