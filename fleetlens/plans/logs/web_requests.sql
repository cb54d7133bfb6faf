-- The requests, each with its server and its distance from the end of its log.
-- uses: web_log_ingest
SELECT *, lower(host) AS server, row_number() OVER (PARTITION BY path ORDER BY line_no DESC) AS from_end
FROM web_log_ingest
WHERE error IS NULL
