-- Every packed time in the snapshots that is a real time, with that time.
-- uses: current_snapshots
SELECT packed, parsed AT TIME ZONE 'UTC' AS ts
FROM (
    SELECT DISTINCT packed, try_strptime(left(packed, 14), '%Y%m%d%H%M%S') AS parsed
    FROM current_snapshots, unnest(list_concat(
        [facts.install_date, facts.last_boot],
        [i.last_referenced FOR i IN cache_items],
        [p.start_time FOR p IN policy_assignments],
        [p.deadline FOR p IN policy_assignments],
        [a.active_time FOR a IN advertisements]
    )) t(packed)
)
WHERE strftime(parsed, '%Y%m%d%H%M%S') = left(packed, 14) AND year(parsed) > 0
