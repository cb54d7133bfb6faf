-- Each status message once.
SELECT DISTINCT ON (record_id) * FROM site_messages WHERE kind = 'status'
