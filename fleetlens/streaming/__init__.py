"""Structured Streaming jobs that incrementally process files as they are added to a table."""
