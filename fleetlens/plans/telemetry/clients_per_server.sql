SELECT upper(rtrim(last_server_name, ' ')) AS management_point, count(DISTINCT machine_id) AS total_clients
FROM devices
WHERE management_point <> ''
GROUP BY management_point
