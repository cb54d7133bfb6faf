-- uses: trace_log_ingest, web_requests
WITH holders AS (
    SELECT client_ip, min(name) AS name
    FROM (SELECT machine_id, name, unnest(ip_addresses) AS client_ip FROM devices)
    GROUP BY client_ip
    HAVING count(DISTINCT machine_id) = 1
),
happenings (name, ts, source, ref, code, detail) AS (
    SELECT host, local_ts - to_minutes(bias), 'trace', path || ':' || line_no, severity, message
    FROM trace_log_ingest WHERE valid
    UNION ALL
    SELECT name, ts, 'web', path || ':' || line_no, status, uri FROM web_requests JOIN holders USING (client_ip)
    UNION ALL
    SELECT DISTINCT name, ts, kind, record_id::VARCHAR, message_id, component
    FROM site_messages JOIN devices USING (machine_id) WHERE kind = 'status'
    UNION ALL
    SELECT DISTINCT name, ts, kind, record_id::VARCHAR, state_id, topic_id
    FROM site_messages JOIN devices USING (machine_id) WHERE kind = 'state'
    UNION ALL
    SELECT DISTINCT name, last_message_time, 'deployment', machine_id || ':' || assignment_id || ':' || ci_id,
           state, deployment_type
    FROM deployment_results JOIN devices USING (machine_id)
),
named AS (SELECT upper(trim(name, ' ')) AS machine, * EXCLUDE (name) FROM happenings)
SELECT machine,
       row_number() OVER (PARTITION BY machine ORDER BY ts, source, ref, code NULLS FIRST, detail NULLS FIRST) AS seq,
       * EXCLUDE (machine)
FROM named
WHERE machine <> '' AND ts IS NOT NULL
