SELECT machine_id, resource_type, name, unique_id, domain_or_workgroup, is_client, u.file_name, u.last_usage
FROM devices, unnest(devices.metered_usage) t(u)
WHERE lower(u.rule_name) = 'harbor vpn 4.2' AND DATE '2025-03-01' - (u.last_usage AT TIME ZONE 'UTC')::DATE < 90
