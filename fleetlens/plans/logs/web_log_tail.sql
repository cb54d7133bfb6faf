-- uses: web_requests
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY ts DESC, line_no DESC)::INT AS place,
       ts, client_ip, uri, status
FROM web_requests
WHERE from_end <= 100
