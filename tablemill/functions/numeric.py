"""Numeric expressions that are safe on dirty data: they never raise, and nulls propagate.

Expressions that are chained across stages reference their input only once. Catalyst inlines the whole chain into any
filter on its result, so three references in each of four stages would evaluate the first input 81 times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablemill.functions.sql_text import identifier, number


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value.cast("double")) < math.inf


def _is_finite_sql(name: str) -> str:
    return f"abs(double({identifier(name)})) < {number(math.inf)}"


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if every column holds a finite number."""
    return F.expr(" AND ".join(map(_is_finite_sql, columns)) or "true")


def _finite_or_nan_sql(name: str) -> str:
    """Build SQL that maps infinities to NaN. Taking the value modulo infinity leaves finite numbers unchanged."""
    return f"{identifier(name)} % {number(math.inf)}"


def finite(column: str) -> Column:
    """Return the column as a double, with NaN and infinities replaced by null."""
    return F.expr(f"nanvl({_finite_or_nan_sql(column)}, NULL)")


def nullify_non_finite(df: DataFrame, column: str) -> Column:
    """Replace NaN and infinities with null in a column of any type, preserving its type."""
    data_type = df.schema[column].dataType
    return (
        finite(column).cast(data_type)
        if isinstance(data_type, (FloatType, DoubleType))
        else F.col(column)
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def count_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null, NaN and infinite values in each row across the given columns."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    checks = (
        _is_finite_sql(c) if c in float_columns else f"{identifier(c)} IS NOT NULL"
        for c in columns
    )
    return F.expr(" + ".join(f"IF({check}, 0, 1)" for check in checks) or "0")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp the result of :func:`finite` to ``[low, high]``.

    ``greatest`` skips nulls and would return the bound, so nulls are passed through as NaN, which compares highest.
    """
    lower_bounded = f"greatest(coalesce({_finite_or_nan_sql(column)}, {number(math.nan)}), {number(low)})"
    return F.expr(f"nanvl(-greatest(-{lower_bounded}, {number(-high)}), NULL)")


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's right-closed bin, i.e. the number of edges strictly below it."""
    sorted_edges = sorted(edges)

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_above = f"{identifier(column)} > {number(sorted_edges[mid])}"
        return f"IF({is_above}, {build_binary_search(mid + 1, high)}, {build_binary_search(low, mid)})"

    return F.expr(
        f"IF({_is_finite_sql(column)}, {build_binary_search(0, len(sorted_edges))}, NULL)"
    )


def weighted_sum(
    columns: Sequence[str],
    weights: Sequence[float],
    intercept: float = 0.0,
    centre: Sequence[float] | None = None,
) -> Column:
    """Compute ``intercept + sum(weight * (x - centre))``. Centring first avoids precision loss from large offsets."""
    offsets = [0.0] * len(columns) if centre is None else centre
    terms = [
        f"{number(weight)} * ({identifier(name)} - {number(offset)})"
        for name, weight, offset in zip(columns, weights, offsets, strict=True)
    ]
    return F.expr(" + ".join([number(intercept), *terms]))


def feature_vector(columns: Sequence[str]) -> Column:
    """The columns as one ``array<double>``, or null if any of them is missing."""
    values = F.expr(
        "array(" + ", ".join(f"double({identifier(name)})" for name in columns) + ")"
    )
    return F.when(all_finite(columns), values)
