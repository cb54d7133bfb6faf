"""Processing of the registry export files saved by the collector."""
