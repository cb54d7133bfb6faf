"""Device compliance and upgrade readiness jobs."""
