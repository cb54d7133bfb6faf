-- uses: web_log_ingest, trace_log_ingest, web_log_tail, trace_log_tail
-- uses: client_requests, successful_scans, errors_after_scan
SELECT
    *,
    (SELECT count(*) FROM web_log_tail WHERE path = file.path) AS tail_rows,
    (SELECT count(*) FROM client_requests WHERE path = file.path) AS client_rows,
    0 AS scans,
    0 AS scan_errors
FROM (
    SELECT path, 'web' AS log_type, count(*) - count(error) AS accepted, count(error) AS rejected,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM web_log_ingest
    GROUP BY path
) AS file
UNION ALL
SELECT
    *,
    (SELECT count(*) FROM trace_log_tail WHERE path = file.path),
    0,
    (SELECT count(*) FROM successful_scans WHERE path = file.path),
    (SELECT count(*) FROM errors_after_scan WHERE path = file.path)
FROM (
    SELECT path, 'trace', count(*) FILTER (valid), count(*) FILTER (NOT valid), min(local_ts), max(local_ts)
    FROM trace_log_ingest
    GROUP BY path
) AS file
