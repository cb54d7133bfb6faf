-- uses: current_snapshots
SELECT machine_id, c.store, c.thumbprint, c.subject, c.issuer, c.not_after, c.has_private_key, c.archived
FROM current_snapshots, unnest(certificates) t(c)
WHERE lower(c.scope) = 'machine' AND lower(c.store) IN ('my', 'root', 'ca', 'sms')
