SELECT server_id, server_name, r.role_name, r.endpoint
FROM site_servers, unnest(roles) t(r)
WHERE r.role_name ILIKE '%management point%'
