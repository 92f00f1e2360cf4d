"""Tests for exact statistics, row numbering and lookup joins against plain Python references."""

import dataclasses
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.errors import SizeLimitError
from tablemill.execution import BROADCAST_BYTES, collect_at_most, materialize
from tablemill.functions.hashing import hash_uniform
from tablemill.primitives.counts import compute_modes
from tablemill.primitives.lookup import lookup_join
from tablemill.primitives.moments import ColumnSummary, compute_scatter, summarize
from tablemill.primitives.quantiles import compute_order_statistics, quantiles
from tablemill.primitives.ranking import add_random_row_numbers, add_global_row_numbers
from tests.support import assert_rows, to_sorted_rows

NAN, INF = math.nan, math.inf


def test_quantiles_match_numpy_across_distributions(frame):
    rng = np.random.default_rng(1)
    size = 30_000
    columns = {
        "normal": rng.normal(size=size),
        "long_tail": rng.lognormal(sigma=20, size=size),
        "mostly_zero": np.where(rng.random(size) < 0.6, 0.0, rng.random(size)),
        "narrow": 1e9 + rng.random(size) * 1e-3,
        "nested_clusters": 1
        + rng.random(size) * rng.choice([1e-3, 1e-8, 1e-13], size, p=[0.1, 0.1, 0.8]),
    }
    df = frame(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    ranks = [0, 1, 299, size // 2, size - 2, size - 1]
    order_stats = compute_order_statistics(df, list(columns), lambda _: ranks)
    interpolated = quantiles(df, list(columns), [0.01, 0.5, 0.99])
    for name, values in columns.items():
        assert order_stats[name] == (
            size,
            {rank: np.sort(values)[rank] for rank in ranks},
        )
        assert interpolated[name] == pytest.approx(
            np.quantile(values, [0.01, 0.5, 0.99]), rel=1e-12
        )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), max_size=40))
def test_order_statistics_match_sorted_finite_values(frame, values):
    actual = compute_order_statistics(
        frame("x double", [(value,) for value in values]), ["x"], range
    )["x"]
    finite_values = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    assert actual == (len(finite_values), dict(enumerate(finite_values)))


def test_median_averages_middle_values_for_even_count(frame):
    df = frame(
        "x int, nothing double",
        [(1, None), (2, NAN), (3, INF), (4, -INF), (None, None)],
    )
    assert quantiles(df, ["x", "nothing"], [0.5]) == {"x": (2.5,), "nothing": None}


def test_constant_column_has_exactly_zero_variance(frame):
    df = frame(
        "x double, single double, nothing int",
        [(0.1, NAN, None)] * 999 + [(0.1, 5.0, None)],
    )
    assert summarize(df, df.columns) == {
        "x": ColumnSummary(1000, 0.1, 0.1, 0.1, 0.0),
        "single": ColumnSummary(1, 5.0, 5.0, 5.0, None),
        "nothing": ColumnSummary(0, None, None, None, None),
    }


def test_scatter_matrix_is_numerically_stable_with_large_means(frame):
    values = np.random.default_rng(2).normal(size=(2000, 2)) + [1e9, -1e7]
    scatter = compute_scatter(
        frame("a double, b double", [*values.tolist(), (NAN, 1.0), (1.0, None)]),
        ["a", "b"],
    )
    assert scatter.count == 2000
    assert scatter.matrix / 1999 == pytest.approx(np.cov(values.T), rel=1e-8)


def test_modes_break_ties_by_value_in_each_type(frame):
    df = frame(
        "text string, whole int, real double, nothing int",
        [
            ("b", 10, NAN, None),
            ("a", 9, NAN, None),
            ("b", 10, NAN, None),
            ("a", 9, 0.0, None),
        ],
    )
    assert compute_modes(df, df.columns) == {
        "text": "a",
        "whole": 9,
        "real": 0.0,
        "nothing": None,
    }


def test_global_row_numbers_are_contiguous_across_partitions(spark, uncoalesced):
    df = spark.range(5000).withColumn(
        "time", F.when(F.col("id") % 3 == 0, 7).otherwise(F.hash("id"))
    )
    sorted_rows = sorted(df.collect(), key=lambda row: (row.time, row.id))
    expected = [
        (*row, row_number, 5000) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows(add_global_row_numbers(df, ["time", "id"]).rows, expected)


def test_random_row_numbers_follow_hash_order_and_avoid_partition_skew(
    spark, uncoalesced
):
    label = F.when(F.col("id") % 10 == 0, "rare")
    df = spark.range(8000).select(
        "id", label.alias("label"), hash_uniform(["id"], "test").alias("draw")
    )
    numbered_df = add_random_row_numbers(df, ["label"], F.col("draw"), "id").withColumn(
        "task", F.spark_partition_id()
    )
    pdf = numbered_df.toPandas().sort_values("draw")
    for _, group in pdf.groupby("label", dropna=False):
        assert list(group.row_position) == list(range(1, len(group) + 1))
        assert set(group.group_size) == {len(group)}
    assert pdf.task.value_counts().max() < 2000


def test_random_row_numbers_scale_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    numbered_df = add_random_row_numbers(
        session.range(900_000), [], hash_uniform(["id"], "test"), "id"
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("row_position"))
        .collect()
    )
    _, row_counts, row_number_sums = zip(*partition_stats)
    assert max(row_counts) < 450_000 and sum(row_number_sums) == 900_000 * 900_001 // 2


def test_large_lookup_join_salts_hot_key_and_preserves_rows(spark, uncoalesced):
    join_key = F.when(F.col("id") % 4 < 2, 0).when(F.col("id") % 4 == 2, F.col("id"))
    df = spark.range(0, 80_000, numPartitions=16).select("id", join_key.alias("key"))
    lookup = materialize(
        spark.range(40_000).select(
            F.col("id").alias("key"), (F.col("id") + 1).alias("found")
        )
    )
    oversized_lookup = dataclasses.replace(lookup, size=BROADCAST_BYTES + 1)

    salted_df = lookup_join(df, oversized_lookup, ["key"])
    assert to_sorted_rows(salted_df) == to_sorted_rows(lookup_join(df, lookup, ["key"]))
    max_partition_rows = (
        salted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 20_000


def test_materialize_reports_row_count_and_size(frame):
    df = frame(
        "id bigint, text string, words array<string>",
        [(1, "x" * 1000, ["ab", None]), (2, None, None)],
    )
    materialized = materialize(df)
    assert (materialized.count, materialized.size) == (2, 2 * 3 * 8 + 1000 + 2 * 8 + 2)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_at_most(spark.range(4), 3, "rows")
