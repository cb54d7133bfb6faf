-- A window lasts less than 34 days, so the days from 20 January on are all that can reach March.
-- uses: maintenance_windows
WITH rules AS (
    SELECT *, start_time AT TIME ZONE 'UTC' AS first
    FROM maintenance_windows
    WHERE window_type BETWEEN 1 AND 5 AND duration_minutes > 0
),
days AS (SELECT range::DATE AS day FROM range(DATE '2025-01-20', DATE '2025-04-01', INTERVAL 1 DAY)),
occurrences AS (
    SELECT *, first AS begins FROM rules WHERE recurrence = 'NONE'
    UNION ALL
    SELECT *, unnest(range(
        first + to_minutes(greatest(date_diff('minute', first, TIMESTAMP '2025-01-20') // period, 0) * period),
        TIMESTAMP '2025-04-01', to_minutes(period)
    ))
    FROM rules WHERE recurrence = 'INTERVAL' AND period > 0
    UNION ALL
    SELECT rules.*, day + first::TIME
    FROM rules, days
    WHERE CASE recurrence
        WHEN 'WEEKLY' THEN dayofweek(day) + 1 = week_day
            AND (day - first::DATE - dayofweek(day) + dayofweek(first)) % nullif(7 * period, 0) = 0
        WHEN 'MONTHLY_WEEKDAY' THEN dayofweek(day) + 1 = week_day
            AND date_diff('month', first, day) % nullif(period, 0) = 0
            AND if(week_order = 5, day + 7 > last_day(day), (dayofmonth(day) + 6) // 7 = week_order)
        WHEN 'MONTHLY_DATE' THEN date_diff('month', first, day) % nullif(period, 0) = 0
            AND if(month_day = 0, day = last_day(day), dayofmonth(day) = month_day)
    END
),
clipped AS (
    SELECT machine_id, window_type, greatest(begins, TIMESTAMP '2025-03-01') AS opens,
           least(begins + to_minutes(duration_minutes), TIMESTAMP '2025-04-01') AS closes
    FROM occurrences
    WHERE begins >= first AND opens < closes
),
-- A span opens when the number of running occurrences leaves 0, and closes when it is back at 0.
changes AS (
    SELECT machine_id, window_type, moment, sum(step) AS change,
           sum(sum(step)) OVER (PARTITION BY machine_id, window_type ORDER BY moment) AS running
    FROM (SELECT *, unnest([opens, closes]) AS moment, unnest([1, -1]) AS step FROM clipped)
    GROUP BY machine_id, window_type, moment
)
SELECT machine_id, window_type, moment AT TIME ZONE 'UTC' AS opens,
       lead(moment) OVER (PARTITION BY machine_id, window_type ORDER BY moment) AT TIME ZONE 'UTC' AS closes
FROM changes
WHERE running IN (0, change)
QUALIFY running > 0
