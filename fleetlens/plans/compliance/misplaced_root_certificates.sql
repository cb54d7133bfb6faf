-- uses: current_snapshots
SELECT machine_id, c.thumbprint, c.subject, c.issuer
FROM current_snapshots, unnest(certificates) t(c)
WHERE lower(c.scope) = 'machine' AND lower(c.store) = 'root' AND lower(c.issuer) IS DISTINCT FROM lower(c.subject)
