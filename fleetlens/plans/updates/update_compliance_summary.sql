-- uses: current_update_states
SELECT
    update_id, title, declined, not_required, missing, installed, other,
    100 * installed::DOUBLE / nullif(installed + missing, 0) AS percent_installed
FROM (
    SELECT
        update_id,
        count(*) FILTER (state_id = 1) AS not_required,
        count(*) FILTER (state_id = 2) AS missing,
        count(*) FILTER (state_id = 3) AS installed,
        count(*) FILTER (state_id IS NULL OR state_id NOT IN (1, 2, 3)) AS other
    FROM current_update_states
    GROUP BY update_id
)
LEFT JOIN (
    SELECT lower(r.update_id) AS update_id, title, declined
    FROM update_revisions r
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY lower(r.update_id))
) USING (update_id)
