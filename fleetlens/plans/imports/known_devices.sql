-- The devices in the form in which import rows are compared with them.
SELECT
    machine_id,
    lower(trim(coalesce(name, ''), ' ')) AS name,
    [lower(trim(m, ' ')) FOR m IN coalesce(mac_addresses, []) IF trim(m, ' ') <> ''] AS macs,
    distinguished_name
FROM devices
