-- uses: current_snapshots, packed_times
SELECT machine_id, kind, deployment_id, package_id, name, starts.ts AS start_time, ends.ts AS deadline
FROM (
    SELECT machine_id, p.kind, p.assignment_id AS deployment_id, NULL AS package_id, p.name, p.start_time, p.deadline
    FROM current_snapshots, unnest(policy_assignments) t(p)
    WHERE p.kind IN ('baseline', 'application', 'update')
    UNION ALL
    SELECT machine_id, if(lower(a.class_name) = 'ccm_tasksequence', 'task_sequence', 'package'),
           a.advertisement_id, a.package_id, a.name, a.active_time, NULL
    FROM current_snapshots, unnest(advertisements) t(a)
    WHERE lower(a.class_name) IN ('ccm_softwaredistribution', 'ccm_tasksequence')
) held
LEFT JOIN packed_times starts ON starts.packed = held.start_time
LEFT JOIN packed_times ends ON ends.packed = held.deadline
