"""Predefined queries over the stored tables. Each takes a SparkSession and the table directory.

Queries that persist data write to a new location under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB queries where SQL can express them; the tests compare the results.
"""
