SELECT
    count(*) AS total_updates,
    count(*) FILTER (NOT declined) AS live_updates,
    count(*) FILTER (is_superseded) AS superseded,
    count(*) FILTER (is_superseded AND NOT declined) AS superseded_live,
    count(*) FILTER (declined) AS declined,
    count(*) FILTER (is_superseded AND update_revisions.declined) AS superseded_declined,
    count(DISTINCT local_update_id) FILTER (is_obsolete) AS obsolete
FROM update_revisions
