-- uses: status_messages
SELECT row_number() OVER (ORDER BY messages DESC, message_id NULLS FIRST, component NULLS FIRST)::INT AS message_rank, *
FROM (SELECT message_id, lower(component) AS component, count(*) AS messages FROM status_messages GROUP BY ALL)
QUALIFY message_rank <= 10
