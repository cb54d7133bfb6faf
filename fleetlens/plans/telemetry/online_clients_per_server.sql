SELECT site_code, server_name, r.internet_enabled, r.shared, r.ssl_state, report_time,
       sum(online)::BIGINT AS online_clients
FROM (SELECT server_id, site_code, server_name, report_time, unnest(roles) AS r FROM site_servers)
JOIN devices USING (server_id)
WHERE lower(rtrim(r.role_name, ' ')) = 'sms management point'
GROUP BY ALL
