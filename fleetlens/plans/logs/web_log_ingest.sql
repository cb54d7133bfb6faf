WITH lines AS (
    SELECT *, last_value(CASE WHEN starts_with(line, '#Fields: ') THEN line[10:] END IGNORE NULLS)
                  OVER (PARTITION BY path ORDER BY line_no) AS header
    FROM (SELECT DISTINCT path, line_no, host, line FROM log_lines WHERE log_type = 'web')
), split AS (
    SELECT
        *,
        string_split(header, ' ') AS names,
        string_split(line, ' ') AS words,
        [nullif(words[list_position(names, name)], '-')
         FOR name IN ['date', 'time', 'c-ip', 'cs-method', 'cs-uri-stem', 'sc-status', 'time-taken']] AS picked
    FROM lines
    WHERE line <> '' AND NOT starts_with(line, '#')
), judged AS (
    SELECT *, try_strptime(picked[1] || ' ' || picked[2], '%Y-%m-%d %H:%M:%S') AS parsed, CASE
        WHEN header IS NULL THEN 'NO_HEADER'
        WHEN len(names) <> len(words) THEN 'FIELD_COUNT'
        WHEN (strftime(parsed, '%Y-%m-%d %H:%M:%S') = picked[1] || ' ' || picked[2] AND year(parsed) > 0) IS NOT TRUE
            THEN 'BAD_TIME'
    END AS error
    FROM split
)
SELECT
    path, line_no, host, parsed AT TIME ZONE 'UTC' AS ts, picked[3] AS client_ip, picked[4] AS method, picked[5] AS uri,
    CASE WHEN regexp_full_match(picked[6], '[0-9]{1,9}') THEN TRY_CAST(picked[6] AS INT) END AS status,
    CASE WHEN regexp_full_match(picked[7], '[0-9]{1,9}') THEN TRY_CAST(picked[7] AS BIGINT) END AS time_taken,
    error
FROM judged
WHERE error IS NULL
UNION ALL BY NAME
SELECT path, line_no, host, error FROM judged WHERE error IS NOT NULL
