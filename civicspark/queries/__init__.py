"""Predefined queries: each takes a SparkSession and a directory, and returns a DataFrame.

The directory contains either the input tables, as ``<name>.parquet``, or a warehouse, and is never
modified. Queries that need to write use their own temporary warehouse. To create persistent tables,
use ``civicspark.plans`` or the command line.
"""
