WITH apps AS (
    SELECT server_id, a.app_id, a.is_client_app, a.source FROM site_servers, unnest(cloud_apps) t(a)
), services AS (
    SELECT server_id, s.service_id, s.state FROM site_servers, unnest(cloud_services) t(s)
), live AS (
    SELECT DISTINCT server_id, app_id, service_id
    FROM (
        SELECT server_id, r.app_id, r.service_id
        FROM site_servers, unnest(app_relations) t(r)
        WHERE r.is_tombstoned IS NOT TRUE
    )
    JOIN apps USING (server_id, app_id)
    JOIN services USING (server_id, service_id)
), actions AS (
    SELECT server_id, 'app' AS entity, app_id AS entity_id, CASE
        WHEN NOT EXISTS (FROM live WHERE live.server_id = apps.server_id AND live.app_id = apps.app_id) THEN 'DELETE'
        WHEN is_client_app THEN 'UPDATE'
        ELSE 'KEEP'
    END AS action, source AS old_value
    FROM apps
    UNION ALL
    SELECT server_id, 'service', service_id, if(
        EXISTS (FROM live WHERE live.server_id = services.server_id AND live.service_id = services.service_id),
        'KEEP', 'UPDATE'
    ), state
    FROM services
)
SELECT *, CASE action WHEN 'KEEP' THEN old_value WHEN 'UPDATE' THEN if(entity = 'app', 1, 6) END AS new_value
FROM actions
