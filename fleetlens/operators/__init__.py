"""DataFrame transformations, with one module per subject.

Operators take tables that follow ``fleetlens.sources.schemas`` and are lazy unless their docstring
says that they stage intermediate tables. Joins use no hints: Spark broadcasts a side that is below
the broadcast threshold, shuffles it otherwise, and splits skewed partitions at runtime.
"""
