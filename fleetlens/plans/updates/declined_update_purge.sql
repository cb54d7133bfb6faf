WITH touched AS (
    SELECT r.local_update_id, e.* FROM revision_edges e JOIN update_revisions r ON r.revision_id = e.revision_id
    UNION
    SELECT r.local_update_id, e.* FROM revision_edges e JOIN update_revisions r ON r.revision_id = e.target_revision_id
)
SELECT
    local_update_id,
    last(update_id ORDER BY revision_id) AS update_id,
    last(title ORDER BY revision_id) AS title,
    count(*) AS revisions,
    (SELECT count(*) FROM touched WHERE touched.local_update_id = r.local_update_id) AS edges
FROM update_revisions r
GROUP BY local_update_id
HAVING bool_or(declined)
