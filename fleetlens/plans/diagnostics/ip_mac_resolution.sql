-- uses: current_snapshots
SELECT h.machine_id, h.machine_name, h.online, h.ip, n.a.mac
FROM (
    SELECT machine_id, machine_name, reachable IS TRUE AS online, CASE WHEN reachable THEN resolved_ips[1] END AS ip
    FROM current_snapshots
) h
LEFT JOIN (SELECT machine_id, unnest(adapters) AS a FROM current_snapshots) n
    ON n.machine_id = h.machine_id AND h.ip IS NOT NULL AND list_contains(n.a.ips, h.ip)
