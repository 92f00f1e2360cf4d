"""Means, standard deviations and covariances of multiple columns in a single scan, ignoring NaN and infinities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.execution import collect_at_most
from tablemill.functions.numeric import all_finite, finite
from tablemill.functions.sql_text import identifier, number

MAX_CLASSES = 10_000
_PILOT_ROWS = 255


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column. ``sd`` is the sample standard deviation; undefined values are ``None``."""

    n_values: int
    min_value: float | None
    max_value: float | None
    mean: float | None
    sd: float | None


def summary_of(column: str) -> Column:
    """Build the :class:`ColumnSummary` aggregate expression for a double column without NaN.

    For a constant column, the mean is exactly that constant and the standard deviation is exactly 0. Rounding
    error would otherwise leave a tiny variance, which scaling would amplify.
    """
    x = identifier(column)
    return F.expr(f"""struct(
            count({x}) AS n_values, min({x}) AS min_value, max({x}) AS max_value,
            least(greatest(avg({x}), min({x})), max({x})) AS mean,
            IF(count({x}) > 1 AND min({x}) = max({x}), 0D, stddev_samp({x})) AS sd)""")


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    finite_df = df.select([finite(name).alias(name) for name in columns])
    summaries = finite_df.agg(*map(summary_of, columns)).first()
    return {name: ColumnSummary(*summary) for name, summary in zip(columns, summaries)}


@dataclass(frozen=True)
class ScatterStats:
    """Count, mean vector and scatter matrix (centered sums of squares and cross products) of the complete rows."""

    count: int
    mean: np.ndarray
    matrix: np.ndarray


def compute_scatter(df: DataFrame, columns: Sequence[str]) -> ScatterStats | None:
    """Compute scatter statistics over the complete rows, or return ``None`` if there are none."""
    return compute_scatter_by_group(df, columns, F.lit(True)).get(True)


def compute_scatter_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[Any, ScatterStats]:
    """Compute scatter statistics over the complete rows of each group.

    Raw sums of products are several times faster than one ``covar_pop`` per pair, but suffer catastrophic
    cancellation far from the origin, so the data is first shifted by the median of a small sample. The sums
    still cover all rows, and the shift affects only rounding error.
    """
    complete_df = df.where(all_finite(columns))
    sample = np.array(complete_df.select(*columns).take(_PILOT_ROWS), dtype=float)
    if not len(sample):
        return {}
    origin = np.sort(sample, axis=0)[len(sample) // 2]

    n_columns = len(columns)
    upper_indices = np.triu_indices(n_columns)
    shifted_cols = [
        F.expr(f"{identifier(name)} - {number(origin[i])} AS x{i}")
        for i, name in enumerate(columns)
    ]
    sums_sql = ", ".join(f"sum(x{i})" for i in range(n_columns))
    products_sql = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(*upper_indices))
    totals_df = (
        complete_df.select(group.alias("class"), *shifted_cols)
        .groupBy("class")
        .agg(
            F.count("*"), F.expr(f"array({sums_sql})"), F.expr(f"array({products_sql})")
        )
    )

    stats_by_group = {}
    for name, count, sums, product_sums in collect_at_most(
        totals_df, MAX_CLASSES, "classes"
    ):
        offset = np.array(sums) / count
        matrix = np.zeros((n_columns, n_columns))
        matrix[upper_indices] = matrix.T[upper_indices] = product_sums
        stats_by_group[name] = ScatterStats(
            count, origin + offset, matrix - count * np.outer(offset, offset)
        )
    return stats_by_group
