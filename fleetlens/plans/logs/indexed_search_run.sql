-- uses: trace_log_search
WITH dated AS (
    SELECT pattern, machine, day, min(day) OVER (PARTITION BY pattern, machine) AS first_day
    FROM (SELECT *, (local_ts AT TIME ZONE 'UTC')::DATE AS day FROM trace_log_search)
)
SELECT
    pattern, day, count(*) AS records, count(DISTINCT machine) AS machines,
    count(DISTINCT machine) FILTER (first_day = day) AS new_machines,
    (SELECT count(DISTINCT machine) FROM dated seen WHERE seen.pattern = dated.pattern AND seen.day <= dated.day)
        AS machines_so_far
FROM dated
GROUP BY pattern, day
