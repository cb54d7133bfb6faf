-- uses: typed_rows, known_devices
WITH facts AS (
    SELECT
        *,
        lower(name) IN (SELECT name FROM known_devices) AS is_known,
        lower(name) IN (SELECT name FROM known_devices WHERE len(macs) > 0) AS has_mac,
        lower(mac) IN (SELECT unnest(macs) FROM known_devices) AS mac_is_stored
    FROM typed_rows
)
SELECT
    row_no,
    CASE
        WHEN name = '' THEN 'INVALID_NAME'
        WHEN has_mac THEN 'KNOWN'
        WHEN is_known AND length(mac) < 17 THEN 'INVALID_MAC'
        WHEN NOT is_known AND length(mac) < 17 THEN 'MAC_REQUIRED'
        WHEN NOT is_known AND mac_is_stored THEN 'MAC_IN_USE'
        WHEN length(mac) = 17 AND length(name) >= 2 THEN 'VALID'
        ELSE 'UNVERIFIED'
    END AS verdict,
    collection_name = '' AS collection_missing,
    length(name) >= 2 AND EXISTS (
        FROM known_devices d WHERE d.distinguished_name IS NOT NULL AND starts_with(d.name, lower(facts.name))
    ) AS in_directory
FROM facts
