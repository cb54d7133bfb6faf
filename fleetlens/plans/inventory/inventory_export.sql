-- uses: active_workstations, address_lists, device_classification, hardware_totals, latest_bios
-- uses: operating_system_names
SELECT DISTINCT
    c.machine_id, k.site, c.user_name AS owner, c.name, k.device_type, k.manufacturer, c.model, k.chassis_type,
    b.serial_number, coalesce(w.full_domain, 'default.example.test') AS domain,
    t.cpu_count, t.cpu_cores, t.cpu_speed, t.cpu_name, t.cpu_manufacturer, t.cpu_architecture,
    t.memory, t.memory_text, t.memory_slot_count,
    b.bios_date, b.bios_manufacturer, b.bios_guid, b.bios_version,
    t.total_disk_space, t.free_disk_space, a.mac_address, a.ip_address, a.ip_subnet,
    coalesce(o.operating_system, '') AS operating_system, coalesce(o.os_edition, '') AS os_edition,
    strftime(w.last_logon AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS last_logon_time,
    t.percent_free_storage_space
FROM active_workstations w
JOIN hardware_inventory c ON c.machine_id = w.machine_id AND c.kind = 'computer'
JOIN device_classification k ON k.machine_id = c.machine_id AND k.computer_key = c.instance_key
JOIN hardware_totals t ON t.machine_id = c.machine_id
JOIN address_lists a ON a.machine_id = c.machine_id
LEFT JOIN latest_bios b ON b.machine_id = c.machine_id
LEFT JOIN operating_system_names o ON o.machine_id = c.machine_id
