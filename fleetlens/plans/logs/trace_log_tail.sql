-- uses: trace_log_ingest
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no DESC)::INT AS place,
       local_ts, severity, message
FROM trace_log_ingest
WHERE valid
QUALIFY place <= 10
