"""Structured Streaming jobs that incrementally update warehouse tables.

``closed_windows`` uses a watermark and Spark's state store. The other jobs must not drop late
data, which rules out a watermark, and without one the state store would grow unbounded. They keep
state in partitioned Parquet instead: each micro-batch rewrites only the affected partitions, and
reprocessing it is idempotent.
"""
