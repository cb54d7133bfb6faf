-- uses: current_snapshots
SELECT machine_id, gateway, c.url, c.type, string_split(c.url, '/')[-1] AS role_id
FROM (SELECT machine_id, unnest(string_split(facts.gateways, ';')) AS gateway FROM current_snapshots)
JOIN (SELECT machine_id, unnest(server_candidates) AS c FROM current_snapshots) USING (machine_id)
WHERE gateway <> '' AND string_split(c.url, '/')[1] = gateway
