"""Tests for evaluation of bucketed results and for threshold curves."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill import SavedResults, named_metrics
from tablemill.operators.curves import threshold_curve
from tablemill.operators.metrics import evaluate, score
from tablemill.sources.storage import Location
from tests.support import assert_rows, to_sorted_rows
from tests.test_jobs import snapshot_files

ACCURACY = named_metrics("accuracy")


@pytest.fixture
def saved(spark, tmp_path):
    """A location with a quote and a space in its path, plus the labels and predictions saved there."""
    location = Location(spark, str(tmp_path / "it's here"))
    labels = spark.range(200).selectExpr(
        "id AS row_id", "IF(id % 9 = 0, NULL, id % 3) AS label", "id % 2 AS side"
    )
    predictions = spark.range(60, 500).selectExpr(
        "id % 2 AS run_id", "id div 2 AS row_id", "id % 4 AS prediction"
    )
    results = SavedResults(location, buckets=5)
    results.save_labels(labels)
    results.save_predictions(predictions)
    return location, labels, predictions


def get_plan_below_join(df) -> str:
    df.collect()
    return re.split(
        "Join|== Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[1]


def test_reopened_results_give_same_metrics_without_shuffling_join_inputs(spark, saved):
    location, labels, predictions = saved
    for table in spark.catalog.listTables(pattern="tablemill_*"):
        spark.sql(f"DROP TABLE {table.name}")
    scores = SavedResults(location).score(ACCURACY, ["side"])
    assert_rows(
        scores,
        score(
            predictions.join(labels, "row_id"), "label", ACCURACY, ["run_id", "side"]
        ).collect(),
    )
    assert (
        "Exchange" not in get_plan_below_join(scores)
        and get_plan_below_join(scores).count("Bucketed: true") == 2
    )

    run_metrics = SavedResults(location).evaluate_run(1, ACCURACY)
    assert_rows(
        run_metrics,
        evaluate(
            labels, predictions.where("run_id = 1"), "row_id", "label", ACCURACY
        ).collect(),
    )
    assert "Exchange" not in get_plan_below_join(run_metrics)


def test_corrected_labels_are_evaluated_without_shuffling_or_rewriting_predictions(
    saved,
):
    location, labels, _ = saved
    files_before = snapshot_files((location / "predictions").path)
    results = SavedResults(location, buckets=99)
    results.save_labels(labels.withColumn("label", F.col("row_id") * 2 % 4))
    assert to_sorted_rows(results.score(ACCURACY), "run_id", "metric_value") == [
        (0, 1.0),
        (1, 0.0),
    ]
    assert "Exchange" not in get_plan_below_join(results.score(ACCURACY))
    assert snapshot_files((location / "predictions").path) == files_before


def test_threshold_curve_matches_reference_across_partitions(
    frame, uncoalesced, monkeypatch
):
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", 0)
    rng = np.random.default_rng(61)
    is_positive = rng.random(700) < 0.3
    scores = np.round(rng.normal(size=700) + is_positive, 1)
    edge_cases = [
        ("lone", 1.0, True),
        ("lone", None, False),
        (None, float("nan"), True),
        (None, 1.0, None),
    ]
    rows = [
        (None, *pair) for pair in zip(scores.tolist(), is_positive.tolist())
    ] + edge_cases
    auc = (1 + np.sign(scores[is_positive, None] - scores[~is_positive])).mean() / 2
    expected = [("lone", 1, 1.0, 1, 0, 1.0, None, 1.0, None)]
    for rank, threshold in enumerate(np.unique(scores)[::-1], start=1):
        true_positives = scores[is_positive] >= threshold
        false_positives = scores[~is_positive] >= threshold
        rates = (
            true_positives.mean(),
            false_positives.mean(),
            is_positive[scores >= threshold].mean(),
        )
        expected.append(
            (
                None,
                rank,
                threshold,
                true_positives.sum(),
                false_positives.sum(),
                *rates,
                auc,
            )
        )
    scored_df = frame("run string, score double, positive boolean", rows)
    assert_rows(
        threshold_curve(scored_df, "score", F.col("positive"), ["run"]), expected
    )
