"""Predefined reports and jobs. Each takes a SparkSession and an input, and returns a DataFrame.

Reports read from a ``source``, which is either a lakehouse or a feed archive directory. Jobs that
load or write tables replay an archive into a new scratch lakehouse, so they never modify a live
environment unless one is passed in. The ``sql`` directory contains DuckDB reference implementations
of most queries, which the tests compare against.
"""
