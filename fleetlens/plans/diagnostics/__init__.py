"""Reports from the diagnostic collector's snapshots."""
