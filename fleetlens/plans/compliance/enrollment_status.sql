-- uses: current_snapshots
SELECT
    machine_id,
    (SELECT count(DISTINCT lower(e.path)) FROM unnest(registry) t(e)
     WHERE regexp_full_match(lower(e.path), 'hklm:\\software\\microsoft\\enrollments\\[^\\]+')
       AND lower(e.name) = 'discoveryservicefullurl'
       AND lower(e.value) = 'https://enroll.example.test/discovery.svc') AS enrollments,
    contains(join_output, 'AzureAdPrt : YES') IS TRUE AS has_token
FROM current_snapshots
