"""Batch jobs, organized into one package per domain.

A job is a function that takes a Spark session and a directory of tables and returns a DataFrame.
Jobs that also write output take an ``output_dir``, which defaults to a new directory under the cluster's
shared directory. Jobs never modify their input: updates to a table are written as a new version.

The ``.sql`` files next to each package's ``jobs.py`` are reference implementations in plain SQL (see
``definitions``). The tests validate job results against them.
"""
