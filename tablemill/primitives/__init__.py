"""Exact statistics, row numbers and lookups that are robust to data skew.

Unlike Spark's built-in ``percentile``, ``mode`` and ``row_number``, these avoid processing a whole group in one task.
"""
