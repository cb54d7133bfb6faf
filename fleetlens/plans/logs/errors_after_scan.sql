-- uses: trace_log_ingest
SELECT path, line_no, code, upper(host) AS machine, local_ts, last_scan
FROM (
    SELECT *, max(local_ts) FILTER (contains(lower(message), 'scan cycle started'))
                  OVER (PARTITION BY upper(host)) AS last_scan
    FROM trace_log_ingest
), unnest(['0x80070008', '0x80070583']) t(code)
WHERE contains(lower(message), code) AND local_ts > last_scan
