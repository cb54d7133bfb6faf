"""Web server logs, trace logs and diagnostic bundles."""
