-- uses: status_messages
SELECT row_number() OVER (ORDER BY messages DESC, raw_id NULLS FIRST, os_error NULLS FIRST)::INT AS error_rank, *
FROM (SELECT raw_id, os_error, count(*) AS messages FROM status_messages GROUP BY ALL)
QUALIFY error_rank <= 10
