"""Deterministic splits, folds and holdouts that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.hashing import DEFAULT_SEED, hash_uniform
from tablemill.primitives.ranking import (
    GROUP_SIZE_COL,
    POSITION_COL,
    add_random_row_numbers,
    add_global_row_numbers,
)

SPLIT = "split"
TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
FOLD = "fold"
TRIAL = "trial"
CLASS_SIZE = "class_size"

Weights = tuple[int, int, int]


@dataclass(frozen=True)
class Holdouts:
    """Stacked holdouts, each with a copy of every row. ``number`` is the holdout index; ``trains`` flags train rows."""

    count: int
    number: Column
    trains: Column

    def own(self, values: Iterable[float | None]) -> Column:
        """Look up the value for each row's holdout, given one value per holdout."""
        return F.get(
            F.array([F.lit(value).cast("double") for value in values]), self.number
        )


def stack_holdouts(
    rows: DataFrame, train_conditions: Sequence[Column]
) -> tuple[DataFrame, Holdouts]:
    """Explode each row into one copy per holdout in a single scan. Each condition flags a holdout's training rows."""
    stacked_df = rows.select(
        "*", F.posexplode(F.array(*train_conditions)).alias("_holdout", "_trains")
    )
    return stacked_df, Holdouts(
        len(train_conditions), F.col("_holdout"), F.col("_trains")
    )


def in_split(*splits: str) -> Column:
    return F.col(SPLIT).isin(*splits)


def before(time_col: str, cutoff: date) -> Column:
    """Check whether a ``timestamp_ntz`` column is before the start of ``cutoff``, regardless of session time zone."""
    return F.col(time_col) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _assign_split(is_train: Column, is_not_test: Column) -> Column:
    return F.when(is_train, TRAIN).when(is_not_test, VALIDATION).otherwise(TEST)


@dataclass(frozen=True)
class CalendarSplit:
    """A time-based split at two cutoff dates, so that a model is evaluated on rows newer than its training data."""

    time: str
    validation_from: date
    test_from: date

    def assign(self, rows: DataFrame) -> DataFrame:
        is_train, is_before_test = (
            before(self.time, cutoff)
            for cutoff in (self.validation_from, self.test_from)
        )
        return rows.withColumn(SPLIT, _assign_split(is_train, is_before_test))

    def covers(self, split: str) -> Column:
        """Return a time range predicate for a split. It is always true for test, whose timestamps may be null."""
        is_train, is_before_test = (
            before(self.time, cutoff)
            for cutoff in (self.validation_from, self.test_from)
        )
        return {TRAIN: is_train, VALIDATION: ~is_train & is_before_test}.get(
            split, F.lit(True)
        )


def filter_split(
    rows: DataFrame, split: str, calendar: CalendarSplit | None = None
) -> DataFrame:
    """Return the rows of one split.

    Spark can't push down a predicate on a computed ``split`` column. If all rows were split by the same ``calendar``,
    pass it to add a timestamp predicate that lets the scan skip the other splits' row groups.
    """
    rows = rows.where(in_split(split))
    return rows.where(calendar.covers(split)) if calendar else rows


def split_random(
    rows: DataFrame, key: str, weights: Weights = (60, 20, 20), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``split`` by hashing the key, without a shuffle. Assignments stay stable as the table grows."""
    train_weight, validation_weight, _ = weights
    random_value = hash_uniform([key], SPLIT, seed) * sum(weights)
    return rows.withColumn(
        SPLIT,
        _assign_split(
            random_value < train_weight, random_value < train_weight + validation_weight
        ),
    )


def split_stratified(
    rows: DataFrame,
    key: str,
    label: str,
    weights: Weights = (60, 20, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``class_size`` and a random ``split`` with exact proportions per class. Null labels form their own class."""
    ranked_df = add_random_row_numbers(
        rows, [label], hash_uniform([key], SPLIT, seed), key
    )
    split_df = ranked_df.withColumns(
        {CLASS_SIZE: F.col(GROUP_SIZE_COL), SPLIT: _assign_split_by_position(weights)}
    )
    return split_df.drop(POSITION_COL, GROUP_SIZE_COL)


def split_in_order(
    rows: DataFrame, order_by: Sequence[str], weights: Weights = (60, 20, 20)
) -> DataFrame:
    """Add a sequential ``split`` with exact proportions, training rows first. ``order_by`` must end in a unique key."""
    return (
        add_global_row_numbers(rows, order_by)
        .rows.withColumn(SPLIT, _assign_split_by_position(weights))
        .drop(POSITION_COL, GROUP_SIZE_COL)
    )


def _assign_split_by_position(weights: Weights) -> Column:
    train_weight, validation_weight, _ = weights
    scaled_pos = F.col(POSITION_COL) * sum(weights)
    size = F.col(GROUP_SIZE_COL)
    return _assign_split(
        scaled_pos <= size * train_weight,
        scaled_pos <= size * (train_weight + validation_weight),
    )


def split_ordered(
    rows: DataFrame, order_by: Sequence[str], train_size: Fraction | int
) -> DataFrame:
    """Add ``row_position`` and ``split``, assigning the first rows to train and the rest to test.

    ``train_size`` is a row count or a fraction of the rows, rounded down. ``order_by`` must end in a unique key.
    """
    ranked_df = add_global_row_numbers(rows, order_by).rows
    multiplier = F.col(GROUP_SIZE_COL) if isinstance(train_size, Fraction) else 1
    is_train = (
        F.col(POSITION_COL) * train_size.denominator
        <= multiplier * train_size.numerator
    )
    return ranked_df.withColumn(SPLIT, F.when(is_train, TRAIN).otherwise(TEST)).drop(
        GROUP_SIZE_COL
    )


def assign_folds(
    rows: DataFrame,
    key: str,
    folds: int,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random zero-based ``fold``. If ``label`` is given, stratify by it and add ``class_size``."""
    random_value = hash_uniform([key], FOLD, seed)
    if label is None:
        return rows.withColumn(FOLD, F.floor(random_value * folds).cast("int"))
    fold = ((F.col(POSITION_COL) - 1) % folds).cast("int")
    ranked_df = add_random_row_numbers(rows, [label], random_value, key)
    return ranked_df.withColumns({CLASS_SIZE: F.col(GROUP_SIZE_COL), FOLD: fold}).drop(
        POSITION_COL, GROUP_SIZE_COL
    )


def fold_by_key(rows: DataFrame, key: str, folds: int) -> DataFrame:
    """Add ``fold`` as an integer key modulo ``folds``, so that other tools can reproduce the assignment."""
    return rows.withColumn(FOLD, F.pmod(key, F.lit(folds)).cast("int"))


def is_train_in_trial(
    key: str, trial: Column, train_share: Fraction, seed: int = DEFAULT_SEED
) -> Column:
    """Check whether a row is in a trial's training set, sampled independently for each row and trial."""
    return hash_uniform([trial, key], TRIAL, seed) < float(train_share)


def split_repeated(
    rows: DataFrame,
    key: str,
    trials: int,
    train_share: Fraction,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate each row per ``trial``, numbered from 1, with an independent random train/test ``split`` in each."""
    exploded_df = rows.withColumn(TRIAL, F.explode(F.sequence(F.lit(1), F.lit(trials))))
    is_train = is_train_in_trial(key, F.col(TRIAL), train_share, seed)
    return exploded_df.withColumn(SPLIT, F.when(is_train, TRAIN).otherwise(TEST))
