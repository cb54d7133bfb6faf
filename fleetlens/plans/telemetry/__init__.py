"""Telemetry from site servers and the site message feed."""
