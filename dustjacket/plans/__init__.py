"""Batch jobs. Each takes DataFrames and output paths, and returns its result as a DataFrame."""
