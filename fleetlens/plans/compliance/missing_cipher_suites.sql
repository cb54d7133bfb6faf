-- uses: current_snapshots, tls_readiness
SELECT machine_id, machine_name, unnest(string_split(missing_ciphers, ';')) AS suite
FROM tls_readiness
JOIN current_snapshots USING (machine_id)
WHERE missing_ciphers <> ''
