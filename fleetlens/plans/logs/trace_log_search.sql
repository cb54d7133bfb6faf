-- uses: trace_log_ingest
SELECT path, line_no, pattern, upper(host) AS machine, local_ts, message
FROM trace_log_ingest, unnest(['0x80070008', '0x80070583']) t(pattern)
WHERE contains(lower(message), pattern)
