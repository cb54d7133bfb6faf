-- Each poll once.
SELECT DISTINCT ON (poll_id) * FROM server_polls
