"""Lazy transformations from DataFrames to a DataFrame. None reads a path, writes or runs a job."""
