-- uses: current_snapshots
SELECT machine_id, working_hours.start_hour, working_hours.end_hour, CASE
    WHEN working_hours.day_mask BETWEEN 0 AND 127 THEN (
        SELECT coalesce(string_agg(name, ' ' ORDER BY bit), '')
        FROM (
            VALUES (1, 'Sunday'), (2, 'Monday'), (4, 'Tuesday'), (8, 'Wednesday'), (16, 'Thursday'), (32, 'Friday'),
                   (64, 'Saturday')
        ) week(bit, name)
        WHERE working_hours.day_mask & bit <> 0
    )
END AS working_days
FROM current_snapshots
