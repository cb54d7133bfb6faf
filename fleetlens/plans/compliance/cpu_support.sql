-- uses: current_snapshots
SELECT machine_id, cpu_model, stepping, CASE
    WHEN architecture = 12 AND vendor = 'qualcomm technologies inc'
        THEN arm_atomics IS TRUE OR ((cp4030 >> 20) & 15 >= 2) IS TRUE
    WHEN (architecture IN (0, 9)) IS NOT TRUE OR cpu_family IS NULL OR cpu_revision IS NULL THEN false
    WHEN vendor = 'authenticamd' THEN cpu_family > 23 OR (cpu_family = 23 AND cpu_model NOT IN (1, 17))
    WHEN vendor IS DISTINCT FROM 'genuineintel' THEN false
    WHEN cpu_family >= 6 AND cpu_model <= 95 THEN cpu_family = 6 AND cpu_model = 85
    WHEN (cpu_family, cpu_model, stepping) = (6, 142, 9) THEN platform_id IS NOT DISTINCT FROM 16
    WHEN (cpu_family, cpu_model, stepping) = (6, 158, 9) THEN platform_id IS NOT DISTINCT FROM 8
    ELSE true
END AS supported
FROM (
    SELECT machine_id, readiness.*, lower(readiness.cpu_vendor) AS vendor,
           (readiness.cpu_revision >> 8) & 255 AS cpu_model, readiness.cpu_revision & 255 AS stepping
    FROM current_snapshots
)
