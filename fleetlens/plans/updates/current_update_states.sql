-- The newest detection message of each machine about each update.
SELECT machine_id, lower(topic_id) AS update_id, state_id
FROM site_messages
WHERE kind = 'state' AND topic_type = 500 AND machine_id IS NOT NULL AND topic_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id, lower(topic_id) ORDER BY ts DESC NULLS LAST, record_id DESC) = 1
