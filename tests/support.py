"""Helpers for comparing DataFrames and querying the test tables with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tablemill.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


@cache
def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with each table in the folder registered as a view."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def select(folder: str, sql: str) -> pd.DataFrame:
    return connect(folder).sql(sql).df()


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_order
    )


def _order(row: Sequence) -> list:
    """Build a sort key that compares floats last, since rounding may differ between two correct results."""
    exact_keys = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_keys + [
        (isinstance(value, float), value if isinstance(value, float) else 0)
        for value in row
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows in any order, comparing floats within tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_order)
    mismatches = [
        (a, e)
        for a, e in zip(actual_rows, expected_rows)
        if not _close(a, e, tolerance)
    ]
    assert not mismatches[:3], f"{len(mismatches)} of {len(expected_rows)} rows differ"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = connect(folder).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(actual, expected.fetchall())
