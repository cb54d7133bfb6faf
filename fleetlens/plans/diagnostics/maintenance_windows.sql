-- uses: current_snapshots
WITH tokens AS (
    SELECT machine_id, w.window_id, w.window_type,
           CASE WHEN regexp_full_match(w.token, '[0-9A-Fa-f]{16}')
               THEN lpad(bin(TRY_CAST('0x' || w.token AS UBIGINT)), 64, '0') END AS bits
    FROM current_snapshots, unnest(service_windows) t(w)
    WHERE w.window_type IS DISTINCT FROM 6
), fields AS (
    -- f['42/3'] is the number in the three bits at offset 42.
    SELECT *, map_from_entries([
        (name, ('0b' || substr(bits, split_part(name, '/', 1)::INT + 1, split_part(name, '/', 2)::INT))::INT)
        FOR name IN ['0/6', '6/5', '11/5', '16/4', '20/6', '26/6', '32/5', '37/5', '42/3', '45/6', '51/5', '56/5',
                     '45/3', '48/3', '48/4', '52/3', '45/5', '50/4']
    ]) AS f
    FROM tokens
)
SELECT
    machine_id,
    window_id,
    window_type,
    MAP {
        1: 'All Programs Service Window', 2: 'Program Service Window', 3: 'Reboot Required Service Window',
        4: 'Software Update Service Window', 5: 'OSD Service Window'
    }[window_type] AS type_label,
    try_strptime(
        format('{}-{}-{} {}:{}', f['20/6'] + 1970, f['16/4'], f['11/5'], f['6/5'], f['0/6']), '%Y-%m-%d %H:%M'
    ) AT TIME ZONE 'UTC' AS start_time,
    f['26/6'] + 60 * f['32/5'] + 1440 * f['37/5'] AS duration_minutes,
    MAP {1: 'NONE', 2: 'INTERVAL', 3: 'WEEKLY', 4: 'MONTHLY_WEEKDAY', 5: 'MONTHLY_DATE'}[f['42/3']] AS recurrence,
    CASE f['42/3']
        WHEN 2 THEN f['45/6'] + 60 * f['51/5'] + 1440 * f['56/5']
        WHEN 3 THEN f['48/3']
        WHEN 4 THEN f['48/4']
        WHEN 5 THEN f['50/4']
    END AS period,
    CASE WHEN f['42/3'] IN (3, 4) THEN f['45/3'] END AS week_day,
    CASE WHEN f['42/3'] = 4 THEN f['52/3'] END AS week_order,
    CASE WHEN f['42/3'] = 5 THEN f['45/5'] END AS month_day
FROM fields
