"""Readers for fleet tables and files, and writers for job output."""
