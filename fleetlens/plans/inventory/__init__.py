"""Device and hardware inventory jobs."""
