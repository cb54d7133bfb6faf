SELECT revision_id, local_update_id, update_id, title, created
FROM update_revisions
WHERE is_superseded AND NOT declined AND is_latest_revision AND created < TIMESTAMPTZ '2025-01-30 00:30:00+00'
