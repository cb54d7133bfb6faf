-- uses: current_snapshots
SELECT
    machine_id,
    count(*) FILTER (scope = 'machine') AS machine_copies,
    count(*) FILTER (scope = 'user') AS user_copies,
    machine_copies = 0 OR user_copies >= 1 AS compliant,
    machine_copies >= 1 AND user_copies >= 1 AS in_both_stores
FROM current_snapshots
LEFT JOIN (
    SELECT machine_id, lower(c.scope) AS scope
    FROM current_snapshots, unnest(certificates) t(c)
    WHERE lower(c.store) = 'root' AND lower(c.serial) = '00c0ffee15600d01'
) USING (machine_id)
GROUP BY machine_id
