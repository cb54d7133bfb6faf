"""Spark analytics jobs for large fleets of managed computers.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``sources``
handles I/O, ``plans`` composes them into batch jobs and ``streaming`` contains the streaming jobs.
"""

__version__ = "0.1.0"
