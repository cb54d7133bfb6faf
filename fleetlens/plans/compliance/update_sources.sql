-- uses: current_snapshots
WITH settings AS (
    SELECT machine_id, first(e.value ORDER BY place) AS url
    FROM current_snapshots, unnest(registry) WITH ORDINALITY t(e, place)
    WHERE lower(e.path) = 'hklm:\software\policies\microsoft\windows\windowsupdate' AND lower(e.name) = 'wuserver'
    GROUP BY machine_id
), addresses AS (
    SELECT
        *,
        CASE WHEN contains(url, '//') THEN split_part(substr(url, strpos(url, '//') + 2), '/', 1) END AS address,
        CASE WHEN contains(address, ':') THEN substr(address, strpos(address, ':') + 1) END AS port_text
    FROM settings
)
SELECT machine_id, url, nullif(lower(split_part(address, ':', 1)), '') AS host,
       CASE WHEN regexp_full_match(port_text, '[0-9]{1,5}') THEN TRY_CAST(port_text AS INT) END AS port
FROM addresses
