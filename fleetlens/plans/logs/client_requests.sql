-- uses: web_requests
SELECT path, line_no, host, ts, method, uri, status, time_taken
FROM web_requests
WHERE from_end <= 1000 AND client_ip = '192.0.2.10'
