-- uses: maintenance_windows
SELECT
    machine_id,
    window_id,
    type_label,
    start_time,
    printf(
        '%02d:%02d:%02d', duration_minutes // 1440, duration_minutes % 1440 // 60, duration_minutes % 60
    ) AS duration,
    CASE recurrence
        WHEN 'NONE' THEN 'Once'
        WHEN 'INTERVAL' THEN 'Every ' || regexp_replace(concat_ws(
            ', ',
            nullif(period // 1440, 0) || ' days',
            nullif(period % 1440 // 60, 0) || ' hours',
            if(period = 0, 0, nullif(period % 60, 0)) || ' minutes'
        ), '\b(1 [a-z]+)s', '\1', 'g')
        WHEN 'WEEKLY' THEN replace(every, '?', 'week') || ' on ' || day_name
        WHEN 'MONTHLY_WEEKDAY' THEN replace(every, '?', 'month') || ' on the ' || order_name || ' ' || day_name
        WHEN 'MONTHLY_DATE'
            THEN replace(every, '?', 'month') || if(month_day = 0, ' on the last day', ' on day ' || month_day)
    END AS schedule
FROM (
    SELECT
        *,
        if(period = 1, 'Every ?', 'Every ' || period || ' ?s') AS every,
        ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][week_day] AS day_name,
        ['first', 'second', 'third', 'fourth', 'last'][week_order] AS order_name
    FROM maintenance_windows
)
