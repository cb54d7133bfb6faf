"""Jobs for device collections (named groups of devices)."""
