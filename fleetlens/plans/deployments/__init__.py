"""Application deployment reporting jobs."""
