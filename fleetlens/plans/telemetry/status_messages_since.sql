-- uses: status_messages
SELECT day, count(*) AS messages
FROM (SELECT (ts AT TIME ZONE 'UTC')::DATE AS day FROM status_messages)
WHERE day > DATE '2025-02-14'
GROUP BY ROLLUP (day)
