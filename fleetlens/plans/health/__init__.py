"""Health checks that combine server polls, logs, site messages and deployment results."""
