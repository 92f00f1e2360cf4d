"""Tests for splits, folds and row keys: proportions, randomness and independence from row order."""

import itertools
import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablemill.operators.keys import with_row_key
from tablemill.operators.splitting import (
    SPLITS,
    CalendarSplit,
    assign_folds,
    filter_split,
    split_ordered,
    split_random,
    split_stratified,
)
from tablemill.queries import splits
from tests.support import assert_rows, connect, to_sorted_rows, select

SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def test_random_split_fractions_hold_overall_by_year_and_by_last_digit(
    spark, tables_dir
):
    fires = select(
        tables_dir,
        "SELECT row_id, year(recorded_at) AS year, abs(row_id) % 10 AS digit FROM fires",
    )
    actual = fires.merge(
        splits.split_random(spark, tables_dir).toPandas(), on="row_id", validate="1:1"
    )
    assert len(actual) == len(fires)
    for _, group in [(None, actual), *actual.groupby("year"), *actual.groupby("digit")]:
        for split, fraction in SPLIT_FRACTIONS.items():
            tolerance = 5 * math.sqrt(len(group) * fraction * (1 - fraction)) + 1
            assert (
                abs((group.split == split).sum() - len(group) * fraction) <= tolerance
            )


def test_stratified_split_fractions_are_exact_per_class(spark, tables_dir):
    actual = splits.split_stratified(spark, tables_dir)
    cars = connect(tables_dir).sql("SELECT row_id, acceptability FROM cars")
    assert_rows(actual.select(cars.columns), cars.fetchall())
    for _, group in (
        actual.toPandas().sort_values("row_id").groupby("acceptability", dropna=False)
    ):
        n = len(group)
        assert set(group.class_size) == {n}
        assert ((group.split == "train").sum(), (group.split != "test").sum()) == (
            3 * n // 5,
            4 * n // 5,
        )
        assert n < 1000 or 0.55 <= (group.split[: n // 2] == "train").mean() <= 0.65


def test_folds_are_balanced_per_class_and_not_assigned_in_id_order(spark, tables_dir):
    actual = splits.assign_folds(spark, tables_dir).toPandas().sort_values("row_id")
    assert list(actual.row_id) == list(
        select(tables_dir, "SELECT row_id FROM biopsies ORDER BY 1").row_id
    )
    for _, group in actual.groupby("diagnosis", dropna=False):
        n = len(group)
        assert set(group.class_size) == {n}
        assert [(group.fold == fold).sum() for fold in range(5)] == [
            (n + 4 - fold) // 5 for fold in range(5)
        ]
        assert n < 1000 or 0.13 <= (group.fold.diff() == 0).mean() <= 0.27


def test_repeated_holdouts_are_independent(spark, tables_dir):
    actual = splits.split_repeated(spark, tables_dir).toPandas()
    is_train = actual.pivot(index="row_id", columns="trial", values="split") == "train"
    n = len(select(tables_dir, "FROM biopsies"))
    fraction = 200 / 369
    assert len(actual) == 10 * n and list(is_train.columns) == list(range(1, 11))
    assert (abs(is_train.sum() - n * fraction) <= 2.5 * math.sqrt(n) + 1).all()
    for trial_a, trial_b in itertools.combinations(is_train.columns, 2):
        assert (
            abs((is_train[trial_a] & is_train[trial_b]).sum() - n * fraction**2)
            <= 2.5 * math.sqrt(n) + 1
        )


@pytest.mark.parametrize(
    "assign",
    [
        lambda df: split_random(df, "id"),
        lambda df: split_stratified(df, "id", "label"),
        lambda df: assign_folds(df, "id", 4),
        lambda df: assign_folds(df, "id", 4, "label"),
    ],
)
def test_assignments_are_independent_of_partitioning(spark, assign):
    df = spark.range(500).withColumn("label", F.col("id") % 3)
    assert to_sorted_rows(assign(df)) == to_sorted_rows(
        assign(df.orderBy(F.desc("id")).repartition(3))
    )


def test_random_split_is_stable_when_rows_are_appended(spark):
    before = to_sorted_rows(split_random(spark.range(200), "id"))
    assert to_sorted_rows(split_random(spark.range(900), "id"))[:200] == before
    assert to_sorted_rows(split_random(spark.range(200), "id", seed=1)) != before


@pytest.mark.parametrize("train", [3, Fraction(1, 3)])
def test_ordered_split_accepts_row_count_or_fraction(spark, train):
    assert to_sorted_rows(
        split_ordered(spark.range(11), ["id"], train).where("split = 'train'"), "id"
    ) == [(0,), (1,), (2,)]


def test_ballot_row_keys_are_unique_and_non_null(spark, tables_dir):
    actual = splits.with_row_key(spark, tables_dir)
    expected = connect(tables_dir).sql(
        "SELECT *, row_number() OVER (PARTITION BY ballots) FROM ballots"
    )
    assert_rows(actual.drop("row_key"), expected.fetchall())
    keys = [key for (key,) in actual.select("row_key").collect()]
    assert None not in keys and len(set(keys)) == len(keys)


def test_row_keys_distinguish_near_duplicates_and_are_stable_when_rows_are_appended(
    frame,
):
    schema = "a string, b string, at timestamp_ntz"
    noon = datetime(2020, 1, 1, 12)
    string_pairs = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("-", "x"),
        ("1:x", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    rows = [(*pair, noon) for pair in string_pairs] + [
        ("a", "bc", noon.replace(microsecond=1))
    ] * 25
    keyed_rows = to_sorted_rows(with_row_key(frame(schema, rows), copies_per_chunk=10))
    assert len({row[0] for row in keyed_rows}) == len(rows)
    assert sorted(row[-1] for row in keyed_rows if row[3] != noon) == list(range(1, 26))
    assert set(keyed_rows) < set(
        to_sorted_rows(with_row_key(frame(schema, rows[::-1] * 2)))
    )


def test_union_preserves_splits_assigned_with_different_cutoff_dates(frame):
    df = frame(
        "recorded_at timestamp_ntz",
        [(datetime(year, 6, 1),) for year in range(2020, 2025)],
    )
    early_split, late_split = (
        CalendarSplit("recorded_at", date(year, 1, 1), date(year + 1, 1, 1))
        for year in (2021, 2023)
    )
    union_df = early_split.assign(df).union(late_split.assign(df))
    assert [filter_split(union_df, split).count() for split in SPLITS] == [4, 2, 4]
    assert [
        filter_split(late_split.assign(df), split, late_split).count()
        for split in SPLITS
    ] == [3, 1, 1]
