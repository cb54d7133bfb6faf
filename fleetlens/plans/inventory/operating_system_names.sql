SELECT
    machine_id,
    instance_key,
    trim(list_reduce(
        [coalesce(caption, ''), 'enterprise', 'standard', 'edition', '®', '\(R\)', ',', 'Microsoft'],
        lambda name, noise: regexp_replace(name, noise, '', 'gi')
    ), ' ') AS operating_system,
    CASE
        WHEN caption ILIKE '%standard%' THEN 'Standard'
        WHEN caption ILIKE '%enterprise%' THEN 'Enterprise'
        WHEN caption ILIKE '%datacenter%' THEN 'Datacenter'
        ELSE ''
    END AS os_edition
FROM hardware_inventory
WHERE kind = 'os'
