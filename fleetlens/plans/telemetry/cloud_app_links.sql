SELECT
    a.server_id, app.app_id, app.client_id, app.name AS app_name, app.is_client_app, app.identifier_uri,
    relation.is_tombstoned, service.name AS service_name
FROM (SELECT server_id, unnest(cloud_apps) AS app FROM site_servers) a
LEFT JOIN (SELECT server_id, unnest(app_relations) AS relation FROM site_servers) r
    ON r.server_id = a.server_id AND relation.app_id = app.app_id
LEFT JOIN (SELECT server_id, unnest(cloud_services) AS service FROM site_servers) s
    ON s.server_id = a.server_id AND service.service_id = relation.service_id
