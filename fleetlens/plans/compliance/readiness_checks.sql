-- uses: current_snapshots, cpu_support
WITH conditions AS (
    SELECT machine_id, r.collected, coalesce([lower(p) FOR p IN r.failed_probes], []) AS failed_probes, MAP {
        'storage': r.os_disk_bytes >= 63.5 * 2 ** 30,
        'memory': list_sum(r.memory_bytes) >= 3.5 * 2 ** 30,
        'tpm': r.tpm_present AND regexp_full_match(version, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(version AS DOUBLE) >= 1.5,
        'processor': r.address_width = 64 AND r.clock_mhz > 1000 AND r.logical_cores >= 2 AND supported,
        'secureboot': MAP {'on': true, 'off': true, 'unsupported': false}[lower(r.secure_boot)]
    } AS holds
    FROM (
        SELECT machine_id, readiness AS r, trim(string_split(readiness.tpm_version, ',')[1], ' ') AS version
        FROM current_snapshots
    )
    JOIN cpu_support USING (machine_id)
), results AS (
    SELECT machine_id, [CASE
        WHEN collected IS NOT TRUE THEN NULL
        WHEN list_contains(failed_probes, name) OR (name = 'secureboot' AND holds[name] IS NULL) THEN 'UNDETERMINED'
        WHEN holds[name] THEN 'PASS'
        ELSE 'FAIL'
    END FOR name IN map_keys(holds)] AS result
    FROM conditions
)
SELECT machine_id, result[1] AS storage, result[2] AS memory, result[3] AS tpm, result[4] AS processor,
       result[5] AS secure_boot
FROM results
