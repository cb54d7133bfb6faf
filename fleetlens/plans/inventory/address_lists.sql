SELECT
    machine_id,
    (SELECT string_agg(a, ';' ORDER BY a) FROM unnest(mac_addresses) t(a)) AS mac_address,
    (SELECT string_agg(a, ';' ORDER BY a) FROM unnest(ip_addresses) t(a)
     WHERE len(string_split(a, '.')) > 3 AND a NOT LIKE '169.%' AND a <> '0.0.0.0') AS ip_address,
    (SELECT string_agg(a, ';' ORDER BY a) FROM unnest(ip_subnets) t(a)
     WHERE len(string_split(a, '.')) > 3 AND a NOT LIKE '169.%' AND a <> '0.0.0.0') AS ip_subnet
FROM devices
