-- uses: trace_log_ingest
SELECT path, line_no, upper(host) AS machine, local_ts,
       row_number() OVER (PARTITION BY upper(host) ORDER BY local_ts DESC, path DESC, line_no DESC) = 1 AS is_last
FROM trace_log_ingest
WHERE contains(lower(message), 'successfully completed scan.')
