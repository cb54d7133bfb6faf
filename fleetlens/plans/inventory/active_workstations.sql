SELECT machine_id, name, full_domain, last_logon
FROM devices
WHERE lower(rtrim(system_role, ' ')) = 'workstation' AND active AND NOT obsolete
