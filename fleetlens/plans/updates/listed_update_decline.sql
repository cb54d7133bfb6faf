SELECT
    listed.update_id, r.revision_id, r.title, r.created, r.is_superseded,
    r.declined AS declined_before, CASE WHEN r.revision_id IS NOT NULL THEN true END AS declined_after
FROM (
    SELECT lower(topic_id) AS update_id
    FROM site_messages
    WHERE kind = 'state' AND topic_type = 500 AND topic_id IS NOT NULL
    GROUP BY 1
    HAVING count(*) = count(*) FILTER (state_id = 1)
) listed
LEFT JOIN update_revisions r ON lower(r.update_id) = listed.update_id
