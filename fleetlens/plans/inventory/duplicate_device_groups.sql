WITH RECURSIVE held AS (
    SELECT machine_id, 'name' AS sort, lower(trim(name, ' ')) AS identifier FROM devices
    UNION SELECT machine_id, 'board', lower(trim(smbios_guid, ' ')) FROM devices
    UNION SELECT machine_id, 'mac', lower(trim(unnest(mac_addresses), ' ')) FROM devices
), telling AS (
    SELECT * FROM held WHERE identifier <> '' QUALIFY count(*) OVER (PARTITION BY sort, identifier) <= 10
), links AS (
    SELECT DISTINCT a.machine_id, b.machine_id AS other FROM telling a JOIN telling b USING (sort, identifier)
), connected AS (
    SELECT * FROM links
    UNION SELECT c.machine_id, l.other FROM connected c JOIN links l ON l.machine_id = c.other
)
SELECT machine_id, min(other) AS group_id, count(*) AS group_size
FROM connected
GROUP BY machine_id
HAVING count(*) >= 2
