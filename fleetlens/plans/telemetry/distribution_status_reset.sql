SELECT
    server_id,
    (dp_summary.errors > 0) IS TRUE AS was_reset,
    if(was_reset, 0, dp_summary.errors) AS errors,
    if(was_reset, 0, dp_summary.in_progress) AS in_progress,
    if(was_reset, dp_summary.total, dp_summary.installed) AS installed,
    dp_summary.total,
    (SELECT count(DISTINCT record_id) FROM site_messages m
     WHERE s.dp_summary.errors > 0 AND m.kind = 'dp_status'
       AND s.server_name <> '' AND contains(lower(m.dp_path), lower(s.server_name))) AS status_removed,
    (SELECT count(DISTINCT record_id) FROM site_messages m
     WHERE s.dp_summary.errors > 0 AND m.kind = 'dp_message' AND m.server_id = s.server_id) AS messages_removed
FROM site_servers s
WHERE dp_summary IS NOT NULL
