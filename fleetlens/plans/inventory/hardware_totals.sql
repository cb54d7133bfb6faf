WITH cpus AS (
    SELECT machine_id, count(*) AS n, sum(cores) AS cores, max(max_clock_mhz) AS speed, min(name) AS name,
           min(manufacturer) AS vendor, if(max(is_64bit) > 0, 'x64', 'x86') AS architecture
    FROM hardware_inventory WHERE kind = 'processor' GROUP BY machine_id
), modules AS (
    SELECT machine_id, count(*) AS n, sum(size_mb)::BIGINT AS size
    FROM hardware_inventory WHERE kind = 'memory' GROUP BY machine_id
), disks AS (
    SELECT machine_id, sum(size_mb)::BIGINT AS size, sum(free_mb)::BIGINT AS free
    FROM hardware_inventory WHERE kind = 'disk' GROUP BY machine_id
)
SELECT
    machine_id,
    cpus.n AS cpu_count,
    coalesce(nullif(cpus.cores, 0), 1)::BIGINT AS cpu_cores,
    cpus.speed AS cpu_speed,
    cpus.name AS cpu_name,
    cpus.vendor AS cpu_manufacturer,
    cpus.architecture AS cpu_architecture,
    modules.size AS memory,
    modules.size || ' MB' AS memory_text,
    modules.n AS memory_slot_count,
    disks.size AS total_disk_space,
    disks.free AS free_disk_space,
    100 * disks.free::DOUBLE / nullif(disks.size, 0) AS percent_free_storage_space
FROM (SELECT DISTINCT machine_id FROM hardware_inventory)
LEFT JOIN cpus USING (machine_id)
LEFT JOIN modules USING (machine_id)
LEFT JOIN disks USING (machine_id)
