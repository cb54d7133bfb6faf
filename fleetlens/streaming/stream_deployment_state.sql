SELECT machine_id, assignment_id, ci_id, deployment_type, state, last_message_time, received_at
FROM deployment_results
WHERE state IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY machine_id, assignment_id, ci_id
    ORDER BY last_message_time DESC NULLS LAST, received_at DESC, state DESC, deployment_type DESC NULLS LAST
) = 1
