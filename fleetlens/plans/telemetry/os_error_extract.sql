SELECT record_id, ts, machine_id, component, os_error
FROM site_messages
WHERE kind = 'status' AND os_error <> 0
