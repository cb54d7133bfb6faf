-- uses: top_status_messages, top_status_errors
SELECT
    message_rank, message_id, component, error_rank, raw_id, os_error, messages,
    message_rank IS NOT NULL AND error_rank IS NOT NULL AND (a.equals > 1 OR b.equals > 1) AS ambiguous
FROM (SELECT *, count(*) OVER (PARTITION BY messages) AS equals FROM top_status_messages) a
FULL JOIN (SELECT *, count(*) OVER (PARTITION BY messages) AS equals FROM top_status_errors) b USING (messages)
