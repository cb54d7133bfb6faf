WITH lines AS (
    SELECT *, max(line_no) FILTER (starts_with(line, '<![LOG[')) OVER (PARTITION BY path ORDER BY line_no) AS first_no
    FROM (SELECT DISTINCT path, line_no, host, line FROM log_lines WHERE log_type = 'trace')
), records AS (
    SELECT path, first_no AS line_no, arg_min(host, lines.line_no) AS host,
           string_agg(line, chr(10) ORDER BY lines.line_no) AS text
    FROM lines
    WHERE first_no IS NOT NULL
    GROUP BY path, first_no
), tagged AS (
    SELECT *, text[8:strpos(text, ']LOG]!>') - 1] AS message, regexp_extract(
        substr(text, strpos(text, ']LOG]!>')),
        '^\]LOG\]!><time="(\d\d:\d\d:\d\d\.\d\d\d)([-+]?\d{1,4})" date="(\d\d-\d\d-\d\d\d\d)" component="([^"]*)" '
            || 'context="([^"]*)" type="([^"]*)" thread="([^"]*)" file="([^"]*)">',
        ['clock', 'bias', 'day', 'component', 'context', 'kind', 'thread', 'source_file']
    ) AS tag
    FROM records
), timed AS (
    SELECT *, try_strptime(tag.day || ' ' || tag.clock, '%m-%d-%Y %H:%M:%S.%g') AS parsed,
           (year(parsed) > 0) IS TRUE AS valid
    FROM tagged
)
SELECT
    path, line_no, host, valid, message, parsed AT TIME ZONE 'UTC' AS local_ts, TRY_CAST(tag.bias AS INT) AS bias,
    tag.component, tag.context,
    CASE WHEN regexp_full_match(tag.kind, '[0-9]') THEN TRY_CAST(tag.kind AS INT) END AS severity,
    tag.thread, tag.source_file
FROM timed
WHERE valid
UNION ALL BY NAME
SELECT path, line_no, host, valid FROM timed WHERE NOT valid
