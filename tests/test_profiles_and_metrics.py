"""Tests for approximate profiles against exact statistics, and for metrics on hand-written labels and predictions."""

import numpy as np
from pyspark.sql import functions as F

from tablemill.operators import metrics
from tablemill.operators.profiles import approximate_distinct
from tablemill.queries import profiles
from tablemill.queries.shared_sql import CLEAN_FIRES, SPLIT_EXPR
from tests.support import assert_rows, to_sorted_rows, select


def test_approximate_distinct_matches_exact_counts_on_machines(spark, tables_dir):
    machines = select(tables_dir, f"SELECT *, {SPLIT_EXPR} AS split FROM machines")
    actual = to_sorted_rows(profiles.profile_distinct_approx(spark, tables_dir))
    assert len(actual) == 10 * 4
    for name, split, n_values, estimate in actual:
        values = (
            machines[name]
            if split == "all"
            else machines[name][machines.split == split]
        )
        assert (n_values, estimate) == (values.count(), values.nunique())


def test_high_cardinality_estimates_are_within_tolerance_and_independent_of_partitioning(
    spark,
):
    split = F.when(F.col("id") < 200_000, "train").otherwise("test")
    df = spark.range(300_000).select(
        "id", F.lit(None).cast("string").alias("nothing"), split.alias("split")
    )
    actual = to_sorted_rows(approximate_distinct(df, ["id", "nothing"]))
    assert actual == to_sorted_rows(
        approximate_distinct(df.coalesce(1), ["id", "nothing"])
    )
    assert all(
        abs(estimate - n_values) <= 0.03 * n_values
        for _, _, n_values, estimate in actual
    )


def test_approximate_quantiles_are_within_rank_error(spark, tables_dir):
    train_pdf = select(tables_dir, f"FROM ({CLEAN_FIRES}) WHERE split = 'train'")
    actual = to_sorted_rows(profiles.profile_quantiles_approx(spark, tables_dir))
    assert len(actual) == 9 * 7
    for name, percent, n_values, quantile in actual:
        values = train_pdf[name].dropna().to_numpy()
        fraction = percent / 100
        assert n_values == len(values) and quantile in values
        assert (values < quantile).sum() <= (fraction + 0.001) * n_values + 1
        assert (values <= quantile).sum() >= (fraction - 0.001) * n_values - 1
    assert (np.diff(np.reshape([row[3] for row in actual], (9, 7))) >= 0).all()


def test_never_predicted_class_has_zero_confusion_counts_and_precision(frame):
    scored_df = frame(
        "y int, prediction int", [(1, 1), (1, 1), (2, 1), (2, None), (None, 3)]
    )
    expected_counts = [
        (1, 1, 2),
        (1, 2, 0),
        (1, None, 0),
        (2, 1, 1),
        (2, 2, 0),
        (2, None, 1),
    ]
    assert_rows(metrics.confusion_matrix(scored_df, "y"), expected_counts)
    assert_rows(
        metrics.precision_recall(scored_df, "y"),
        [
            ("class", 1, 2, 2 / 3, 1.0, 0.8),
            ("class", 2, 2, 0.0, 0.0, 0.0),
            ("macro", None, 4, 1 / 3, 0.5, 0.4),
            ("weighted", None, 4, 1 / 3, 0.5, 0.4),
        ],
    )


def test_evaluate_joins_on_key_and_counts_unmatched_rows_on_both_sides(frame):
    labels = frame(
        "key int, y double", [(1, 2.0), (2, 0.0), (3, 5.0), (4, None), (5, 1.0)]
    )
    predictions = frame(
        "key int, prediction double",
        [(2, 3.0), (1, 1.0), (4, 1.0), (5, float("nan")), (9, 1.0)],
    )
    actual = metrics.evaluate(
        labels,
        predictions,
        "key",
        "y",
        metrics.named_metrics("mse", "relative_deviation"),
    )
    assert_rows(actual, [("mse", 2, 5.0, 1, 1), ("relative_deviation", 1, 0.5, 1, 1)])


def test_r_squared_is_undefined_for_constant_label(frame):
    scored_df = frame(
        "y double, prediction double", [(0.1, 0.1), (0.1, 0.2), (0.1, 0.3)]
    )
    assert_rows(
        metrics.score(scored_df, "y", metrics.named_metrics("r2")), [("r2", 3, None)]
    )
