-- uses: assigned_results
SELECT
    application,
    collection_id,
    count(DISTINCT machine_id) FILTER (outcome = 'success') AS success,
    count(DISTINCT machine_id) FILTER (outcome = 'in_progress') AS in_progress,
    count(DISTINCT machine_id) FILTER (outcome = 'not_met') AS not_met,
    count(DISTINCT machine_id) FILTER (outcome = 'failed') AS failed,
    count(DISTINCT machine_id) FILTER (outcome IS NULL) AS other,
    count(DISTINCT machine_id) AS devices
FROM (
    SELECT *, CASE
        WHEN state BETWEEN 1000 AND 1002 THEN 'success'
        WHEN state BETWEEN 2000 AND 2020 THEN 'in_progress'
        WHEN state IN (3000, 3001) THEN 'not_met'
        WHEN state BETWEEN 5000 AND 5010 THEN 'failed'
    END AS outcome
    FROM assigned_results
)
GROUP BY application, collection_id
