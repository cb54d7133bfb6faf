-- uses: trace_log_ingest
SELECT path, line_no, format(
    '<![LOG[{}]LOG]!><time="{}{}" date="{}" component="{}" context="{}" type="{}" thread="{}" file="{}">',
    message, strftime(local_ts AT TIME ZONE 'UTC', '%H:%M:%S.%g'), bias,
    strftime(local_ts AT TIME ZONE 'UTC', '%m-%d-%Y'),
    component, context, coalesce(severity, 0), thread, source_file
) AS record
FROM trace_log_ingest
WHERE valid
