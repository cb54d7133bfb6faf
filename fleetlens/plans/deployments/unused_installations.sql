-- uses: assigned_results
WITH newest AS (
    SELECT * FROM assigned_results
    QUALIFY rank() OVER (
        PARTITION BY machine_id, assignment_id ORDER BY last_message_time DESC NULLS LAST, received_at DESC, state DESC
    ) = 1
), used AS (
    SELECT DISTINCT machine_id, lower(rtrim(u.rule_name, ' ')) AS application
    FROM devices, unnest(devices.metered_usage) t(u)
    WHERE DATE '2025-03-01' - (u.last_usage AT TIME ZONE 'UTC')::DATE < 90
)
SELECT
    n.application,
    count(DISTINCT n.machine_id) AS installed,
    count(DISTINCT n.machine_id) FILTER (used.machine_id IS NULL) AS unused
FROM newest n
LEFT JOIN used ON used.machine_id = n.machine_id AND used.application = n.application
WHERE n.state IN (1000, 1001)
GROUP BY n.application
