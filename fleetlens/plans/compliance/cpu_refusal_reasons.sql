-- uses: current_snapshots, cpu_support, readiness_checks
WITH processors AS (
    SELECT
        machine_id,
        supported,
        readiness.*,
        lower(readiness.cpu_vendor) AS vendor,
        vendor = 'genuineintel' AND readiness.architecture IN (0, 9) AND readiness.cpu_family = 6
            AND stepping = 9 AND cpu_model IN (142, 158) AS tests_platform,
        concat(
            'Manufacturer: ', readiness.cpu_vendor, ', Architecture: ', readiness.architecture,
            ', CPUFamily: ', readiness.cpu_family, ', ProcessorRevision: ', readiness.cpu_revision
        ) AS description
    FROM current_snapshots
    JOIN cpu_support USING (machine_id)
    JOIN readiness_checks USING (machine_id)
    WHERE processor IN ('PASS', 'FAIL')
)
SELECT
    machine_id,
    CASE
        WHEN supported THEN NULL
        WHEN trim(coalesce(vendor, ''), ' ') = '' THEN 'NO_VENDOR'
        WHEN (architecture IN (0, 9, 12)) IS NOT TRUE THEN 'ARCHITECTURE'
        WHEN architecture = 12 THEN if(vendor = 'qualcomm technologies inc', 'ATOMICS', 'VENDOR')
        WHEN vendor NOT IN ('genuineintel', 'authenticamd') THEN 'VENDOR'
        WHEN tests_platform THEN 'PLATFORM'
        ELSE 'FAMILY'
    END AS reason,
    concat(
        '{AddressWidth=', address_width, '; MaxClockSpeed=', clock_mhz, '; NumberOfLogicalCores=', logical_cores,
        '; Manufacturer=', cpu_vendor, '; Caption=', cpu_caption, '; ',
        CASE
            WHEN tests_platform THEN 'PlatformId ' || coalesce(platform_id, -1)
            WHEN reason = 'NO_VENDOR' THEN 'Manufacturer is null or empty'
            WHEN reason = 'ARCHITECTURE' THEN 'Unsupported CPU category. ' || description
            WHEN reason = 'VENDOR' AND architecture = 12 THEN 'The processor isn''t currently supported for Windows 11'
            WHEN reason = 'VENDOR' THEN 'Unsupported ' || description
            WHEN reason = 'ATOMICS' THEN 'Processor does not implement ARM v8.1 atomic instruction'
        END,
        '}'
    ) AS details
FROM processors
