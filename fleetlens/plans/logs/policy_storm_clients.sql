-- uses: web_requests
SELECT *, sum(requests) OVER (PARTITION BY server, minute)::BIGINT AS server_requests
FROM (SELECT server, date_trunc('minute', ts) AS minute, client_ip, count(*) AS requests FROM web_requests GROUP BY ALL)
QUALIFY client_ip IS NOT NULL AND requests >= 20
