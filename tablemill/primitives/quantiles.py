"""Exact quantiles for multiple columns by iterative histogram refinement, without sorting the data.

The first scan bins values into buckets of about 1% relative width and records each bucket's count, minimum and
maximum. This maps every target rank to a bucket, and resolves it if the bucket has a single distinct value.
Each later scan splits only the unresolved buckets into up to 4,096 sub-buckets. Discrete codes and scores need
one scan, and limited-precision measurements need two. Only bucket aggregates are shuffled or collected, and the
number of buckets is bounded by the double-precision format, not by the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, create_local_df
from tablemill.functions.numeric import finite

_BUCKETS_PER_DOUBLING = 64
_SMALLEST_EXPONENT = -1075
_MAX_PARTS_PER_SPAN = 1 << 12
_MAX_PARTS = 1 << 20
_MAX_SCANS_BEFORE_CHECKPOINT = 2


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, with the count inside it (``size``) and below it (``below``)."""

    column_no: int
    low: float
    high: float
    size: int
    below: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range bounds determine it, otherwise ``None``."""
        if self.low == self.high or rank == self.below:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


class _Histogram(NamedTuple):
    """The minimum, maximum and count of each non-empty bucket, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    def narrow(self, parent_range: _ValueRange, rank: int) -> _ValueRange:
        """Return the bucket containing ``rank``, given the range that this histogram subdivides."""
        counts_below = parent_range.below + np.cumsum(self.size) - self.size
        bucket_index = np.searchsorted(counts_below, rank, side="right") - 1
        return _ValueRange(
            parent_range.column_no,
            *(array[bucket_index].item() for array in (*self, counts_below)),
        )


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested 0-based ranks."""

    n_values: int
    at_rank: dict[int, float]


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> dict[str, tuple[float, ...] | None]:
    """Compute quantiles by linear interpolation at ``probability * (n - 1)``. Empty columns map to ``None``.

    With ``exact=False``, use an approximate sketch with a relative rank error of 1/10,000, always in one scan.
    """
    if not exact:
        estimates = df.agg(
            *[
                F.percentile_approx(finite(name), list(probabilities))
                for name in columns
            ]
        ).first()
        return {
            name: values and tuple(values) for name, values in zip(columns, estimates)
        }
    return quantiles_by_group(df, columns, probabilities, F.lit(0), 1)[0]


def quantiles_by_group(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group: Column,
    n_groups: int,
) -> list[dict[str, tuple[float, ...] | None]]:
    """Compute exact :func:`quantiles` for a small number of 0-indexed groups, sharing scans across groups."""

    def get_positions(n_values: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (n_values - 1) for probability in probabilities
        ]

    def interpolate(at_rank: dict[int, float], position: Fraction) -> float:
        low = Fraction(at_rank[math.floor(position)])
        high = Fraction(at_rank[math.ceil(position)])
        return float(low + (position % 1) * (high - low))

    long_df = df.select(
        group.alias("group"),
        F.posexplode(F.array(*map(finite, columns))).alias("place", "value"),
    )
    indexed_df = long_df.select(
        (F.col("group") * len(columns) + F.col("place")).alias("column_no"), "value"
    )
    stats = _compute_order_statistics(
        indexed_df,
        n_groups * len(columns),
        lambda n: [f(p) for p in get_positions(n) for f in (math.floor, math.ceil)],
    )
    results = iter(
        tuple(interpolate(at_rank, p) for p in get_positions(n)) if n else None
        for n, at_rank in stats
    )
    return [dict(zip(columns, results)) for _ in range(n_groups)]


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Return each column's finite values at the ranks given by ``get_ranks(n_values)``."""
    long_df = df.select(
        F.posexplode(F.array(*map(finite, columns))).alias("column_no", "value")
    )
    return dict(
        zip(columns, _compute_order_statistics(long_df, len(columns), get_ranks))
    )


def _compute_order_statistics(
    long_df: DataFrame, n_columns: int, get_ranks: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    long_df = long_df.where(F.col("value").isNotNull())
    counts = dict.fromkeys(range(n_columns), 0)
    ranges: dict[tuple[int, int], _ValueRange] = {}
    for column_no, histogram in _collect_histograms(
        long_df, "column_no", _logarithmic_bucket()
    ).items():
        counts[column_no] = int(histogram.size.sum())
        full_range = _ValueRange(
            column_no, -math.inf, math.inf, counts[column_no], below=0
        )
        ranges |= {
            (column_no, rank): histogram.narrow(full_range, rank)
            for rank in get_ranks(full_range.size)
        }

    n_scans = 1
    while unresolved := {
        key: bucket for key, bucket in ranges.items() if bucket.value_at(key[1]) is None
    }:
        range_ids = {
            bucket: range_id for range_id, bucket in enumerate(set(unresolved.values()))
        }
        filtered_df = _filter_to_ranges(long_df, range_ids)
        if n_scans == _MAX_SCANS_BEFORE_CHECKPOINT:
            filtered_df = checkpoint(filtered_df)
            long_df = filtered_df.select("column_no", "value")
        n_buckets = max(2, min(_MAX_PARTS_PER_SPAN, _MAX_PARTS // len(range_ids)))
        histograms = _collect_histograms(
            filtered_df, "span_no", _linear_bucket(n_buckets)
        )
        ranges |= {
            key: histograms[range_ids[bucket]].narrow(bucket, key[1])
            for key, bucket in unresolved.items()
        }
        n_scans += 1

    stats = [OrderStatistics(count, {}) for count in counts.values()]
    for (column_no, rank), bucket in ranges.items():
        stats[column_no].at_rank[rank] = bucket.value_at(rank)
    return stats


def _logarithmic_bucket() -> Column:
    """Return a log-scale bucket ID, monotonic over all doubles. Zero has no logarithm, so its bucket is null."""
    value = F.col("value")
    return F.signum(value) * F.floor(
        (F.log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    )


def _linear_bucket(n_buckets: int) -> Column:
    """Return an equal-width bucket ID, or the value itself if the range has at most ``n_buckets`` values."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    return F.when(F.col("size") <= n_buckets, value).otherwise(
        F.floor((value - low) / (high - low) * n_buckets)
    )


def _filter_to_ranges(
    long_df: DataFrame, range_ids: Mapping[_ValueRange, int]
) -> DataFrame:
    """Filter to values within the given ranges. The broadcast table has at most one range per target rank."""
    ranges_df = create_local_df(
        long_df.sparkSession,
        [
            (range_id, bucket.column_no, bucket.low, bucket.high, bucket.size)
            for bucket, range_id in range_ids.items()
        ],
        "span_no int, column_no int, low double, high double, size bigint",
    )
    joined_df = long_df.join(F.broadcast(ranges_df), "column_no")
    return joined_df.where(F.col("value").between(F.col("low"), F.col("high")))


def _collect_histograms(
    long_df: DataFrame, group_col: str, bucket: Column
) -> dict[int, _Histogram]:
    aggregates = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    buckets_pdf = (
        long_df.groupBy(group_col, bucket.alias("bucket"))
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
    )
    return {
        group_id: _Histogram(
            *(group_pdf[name].to_numpy() for name in _Histogram._fields)
        )
        for group_id, group_pdf in buckets_pdf.sort_values("low").groupby(group_col)
    }
