-- uses: current_snapshots, packed_times
SELECT
    machine_id, machine_name, facts.domain, facts.manufacturer, facts.model, facts.memory_mb, facts.os_caption,
    if(facts.os_major >= 10, 10, 7) AS os_family,
    installed.ts AS install_date,
    booted.ts AS last_boot,
    facts.site_code, facts.agent_version,
    a.alias AS adapter, coalesce(a.ipv4, a.ipv6) AS ip, coalesce(a.gateway_v4, a.gateway_v6) AS gateway
FROM (
    SELECT machine_id, machine_name, facts, unnest(if(len(adapters) > 0, adapters, [NULL])) AS a FROM current_snapshots
)
LEFT JOIN packed_times installed ON installed.packed = facts.install_date
LEFT JOIN packed_times booted ON booted.packed = facts.last_boot
