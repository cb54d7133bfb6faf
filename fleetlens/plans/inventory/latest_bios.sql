SELECT
    b.machine_id,
    b.serial_number,
    trim(b.manufacturer, ' ') AS bios_manufacturer,
    trim(b.version, ' ') AS bios_version,
    strftime(b.release_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS bios_date,
    d.smbios_guid AS bios_guid
FROM hardware_inventory b
LEFT JOIN devices d USING (machine_id)
WHERE b.kind = 'bios'
QUALIFY b.instance_key = max(b.instance_key) OVER (PARTITION BY b.machine_id)
