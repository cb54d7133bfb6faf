-- uses: current_snapshots
SELECT
    machine_id,
    CASE
        WHEN regexp_full_match(facts.os_version, '[0-9]{1,9}(\.[0-9]{1,9}){1,3}') IS NOT TRUE THEN 'UNKNOWN'
        WHEN (split_part(facts.os_version, '.', 1)::INT, split_part(facts.os_version, '.', 2)::INT) >= (6, 3)
            THEN 'NOT_NEEDED'
        WHEN list_contains([lower(h.hotfix_id) FOR h IN hotfixes], 'kb3140245') THEN 'READY'
        ELSE 'HOTFIX_MISSING'
    END AS status,
    coalesce(array_to_string([
        suite FOR suite IN [
            'TLS_ECDHE_RSA_WITH_AES_256_GCM_SHA384', 'TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256',
            'TLS_DHE_RSA_WITH_AES_256_GCM_SHA384', 'TLS_DHE_RSA_WITH_AES_128_GCM_SHA256'
        ] IF list_contains(enabled, lower(suite)) IS NOT TRUE
    ], ';'), '') AS missing_ciphers
FROM (SELECT *, [lower(s) FOR s IN cipher_suites] AS enabled FROM current_snapshots)
