-- uses: latest_bios
WITH chassis AS (
    SELECT code::VARCHAR AS code, label
    FROM unnest([
        'Other', 'Unknown', 'Desktop', 'Low Profile Desktop', 'Pizza Box', 'Mini Tower', 'Tower', 'Portable',
        'Laptop', 'Notebook', 'Hand Held', 'Docking Station', 'All in One', 'Sub Notebook', 'Space-Saving',
        'Lunch Box', 'Main System Chassis', 'Expansion Chassis', 'SubChassis', 'Bus Expansion Chassis',
        'Peripheral Chassis', 'RAID Chassis', 'Rack Mount Chassis', 'Sealed-case PC', 'Multi-system chassis',
        'Compact PCI', 'Advanced TCA', 'Blade', 'Blade Enclosure', 'Tablet', 'Convertible', 'Detachable',
        'IoT Gateway', 'Embedded PC', 'Mini PC', 'Stick PC'
    ]) WITH ORDINALITY t(label, code)
), sites(place, fragment, site) AS (
    VALUES (1, 'ald', 'Alderwick'), (2, 'brx', 'Brixmoor'), (3, 'cvn', 'Corvane'), (4, 'dun', 'Dunmere'),
           (5, 'els', 'Elsford')
), vendors(place, fragment, vendor) AS (
    VALUES (1, 'dell', 'Dell'), (2, 'ibm', 'IBM'), (3, 'compaq', 'Compaq'), (4, 'lenovo', 'Lenovo'),
           (5, 'fujitsu', 'Fujitsu Siemens'), (6, 'hp', 'Hewlett-Packard'), (7, 'hewlett', 'Hewlett-Packard'),
           (8, 'vm', 'VMWare')
)
SELECT
    c.machine_id,
    c.instance_key AS computer_key,
    e.instance_key AS enclosure_key,
    coalesce((SELECT arg_min(site, place) FROM sites WHERE contains(lower(c.name), fragment)), 'Global') AS site,
    CASE
        WHEN lower(c.model) = 'vmware virtual platform' OR lower(b.serial_number) = 'vmware*' THEN 'Virtual Machine'
        WHEN e.chassis_type IN ('8', '9', '10', '11', '12', '14', '18', '21') THEN 'Notebook'
        ELSE 'Desktop'
    END AS device_type,
    coalesce(chassis.label, '') || ' (' || e.chassis_type || ')' AS chassis_type,
    coalesce(
        (SELECT arg_min(vendor, place) FROM vendors WHERE contains(lower(c.manufacturer), fragment)), c.manufacturer
    ) AS manufacturer
FROM hardware_inventory c
LEFT JOIN hardware_inventory e ON e.machine_id = c.machine_id AND e.kind = 'enclosure'
LEFT JOIN latest_bios b ON b.machine_id = c.machine_id
LEFT JOIN chassis ON chassis.code = e.chassis_type
WHERE c.kind = 'computer'
