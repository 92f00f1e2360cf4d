"""Batch jobs. Each reads DataFrames, writes its results to a given location, and is safe to rerun."""
