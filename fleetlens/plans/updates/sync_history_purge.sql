SELECT DISTINCT record_id, ts, namespace_id, event_id
FROM site_messages
WHERE kind = 'catalog' AND (namespace_id = 2 AND event_id IN (381, 382, 384, 386, 387, 389)) IS NOT TRUE
