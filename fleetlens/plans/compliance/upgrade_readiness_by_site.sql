-- uses: current_snapshots, readiness_checks, hardware_readiness
SELECT
    CASE grouping(site_code, manufacturer) WHEN 0 THEN 'manufacturer' WHEN 1 THEN 'site' ELSE 'fleet' END AS level,
    site_code,
    manufacturer,
    count(*) AS devices,
    count(*) FILTER (return_code = 0) AS capable,
    count(*) FILTER (return_code = 1) AS not_capable,
    count(*) FILTER (return_code < 0) AS unknown,
    count(*) FILTER (return_code = 1 AND c.storage = 'FAIL') AS storage,
    count(*) FILTER (return_code = 1 AND c.memory = 'FAIL') AS memory,
    count(*) FILTER (return_code = 1 AND c.tpm = 'FAIL') AS tpm,
    count(*) FILTER (return_code = 1 AND c.processor = 'FAIL') AS processor,
    count(*) FILTER (return_code = 1 AND c.secure_boot = 'FAIL') AS secure_boot
FROM (SELECT machine_id, facts.site_code, facts.manufacturer FROM current_snapshots)
JOIN hardware_readiness USING (machine_id)
JOIN readiness_checks c USING (machine_id)
GROUP BY ROLLUP (site_code, manufacturer)
