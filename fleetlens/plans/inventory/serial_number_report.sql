SELECT b.machine_id, b.instance_key, d.name AS computer_name, b.serial_number, b.manufacturer
FROM hardware_inventory b
JOIN devices d USING (machine_id)
WHERE b.kind = 'bios'
