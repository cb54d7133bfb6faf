WITH lines AS (
    SELECT DISTINCT path, line_no, line, regexp_extract(path, '(?s)^bundles/([^/]+)/(.+)$', ['folder', 'file']) AS part
    FROM log_lines
), named AS (
    SELECT
        *,
        regexp_extract(part.folder, '(?s)^(.+)-(\d{4}-\d\d-\d\d-\d\d-\d\d)$', ['name', 'stamp']) AS folder,
        try_strptime(struct_extract(folder, 'stamp'), '%Y-%m-%d-%H-%M') AS parsed
    FROM lines
    WHERE part.folder <> ''
)
SELECT path, line_no, CASE WHEN year(parsed) > 0 THEN upper(folder.name) END AS machine,
       CASE WHEN year(parsed) > 0 THEN parsed AT TIME ZONE 'UTC' END AS collected_at, part.file, line
FROM named
