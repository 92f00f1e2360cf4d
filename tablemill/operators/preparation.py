"""Preprocessing pipelines whose stages are fitted on training data and can then be applied to any dataset."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import create_local_df, union_all
from tablemill.functions.numeric import count_missing
from tablemill.operators.splitting import SPLIT, SPLITS, TRAIN, Holdouts, in_split
from tablemill.sources.artifacts import Savable

STATE_SCHEMA = "field_name string, item string, state_value double, state_text string"
LOG_SCHEMA = "step int, split string, stage string, n_rows bigint, n_null_cells bigint"


def build_state_table(
    spark: SparkSession, entries: Iterable[tuple[str, str, float | str | None]]
) -> DataFrame:
    """Build a DataFrame of fitted state from (field, item, value) entries. Values are numbers, strings or null."""

    def split_by_type(value: float | str | None) -> tuple[float | None, str | None]:
        return (
            (None, value)
            if value is None or isinstance(value, str)
            else (float(value), None)
        )

    return create_local_df(
        spark,
        [(name, item, *split_by_type(value)) for name, item, value in entries],
        STATE_SCHEMA,
    )


def build_pair_state_table(
    spark: SparkSession, pairs: Mapping[str, tuple | None], items: tuple[str, str]
) -> DataFrame:
    """Call :func:`build_state_table` for a step that fits two named statistics per column."""
    entries = [
        (name, *entry)
        for name, pair in pairs.items()
        for entry in zip(items, pair or (None, None))
    ]
    return build_state_table(spark, entries)


class Stage(ABC):
    """An unfitted preprocessing stage."""

    @abstractmethod
    def fit(self, train_df: DataFrame) -> Step:
        """Fit on training data. The returned step stores its own state and never rereads that data."""


class MultiHoldoutStage(ABC):
    """A stage that can be fitted for multiple holdouts with the same number of scans as a single fit."""

    @abstractmethod
    def fit_and_apply_each(self, df: DataFrame, holdouts: Holdouts) -> DataFrame:
        """Fit on each holdout's training rows, then transform all rows of that holdout."""


class Step(Stage, Savable):
    """A stage that is ready to apply, either because it is fitted or because it needs no fitting."""

    def fit(self, train_df: DataFrame) -> Step:
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Update or add columns without dropping rows."""
        return df

    def keeps(self, df: DataFrame) -> Column | None:
        """Return a never-null predicate selecting the transformed rows to train on, or ``None`` to keep all rows."""
        return None

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state in the format of :func:`build_state_table`."""
        return build_state_table(spark, [])


@dataclass(frozen=True)
class Preparation:
    """An ordered pipeline of named stages, each fitted on the training rows output by the previous stage."""

    stages: Mapping[str, Stage] = field(default_factory=dict)

    def fit(self, train_df: DataFrame) -> FittedPreparation:
        return self.fit_transform(train_df)[0]

    def fit_transform(self, train_df: DataFrame) -> tuple[FittedPreparation, DataFrame]:
        """Return the fitted pipeline and the transformed, filtered training data."""
        steps = {}
        for name, stage in self.stages.items():
            step = steps[name] = stage.fit(train_df)
            train_df = step.transform(train_df)
            if (train_filter := step.keeps(train_df)) is not None:
                train_df = train_df.where(train_filter)
        return FittedPreparation(steps), train_df


@dataclass(frozen=True)
class FittedPreparation(Savable):
    steps: Mapping[str, Step] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply all steps for inference, without dropping rows."""
        for step in self.steps.values():
            df = step.transform(df)
        return df

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply all steps to data with a ``split`` column, filtering only training rows to avoid biasing evaluation."""
        for step in self.steps.values():
            df = step.transform(df)
            if (train_filter := step.keeps(df)) is not None:
                df = df.where(~in_split(TRAIN) | train_filter)
        return df

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Transform all rows and add ``flag_col``, which is true for rows that pass every step's training filter."""
        df = df.withColumn(flag_col, F.lit(True))
        for step in self.steps.values():
            df = step.transform(df)
            if (train_filter := step.keeps(df)) is not None:
                df = df.withColumn(flag_col, F.col(flag_col) & train_filter)
        return df

    def audit(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Count the remaining rows and their missing values in ``columns`` per split after each :meth:`prepare` step.

        Rows are flagged instead of dropped, so one scan covers all steps without using accumulators,
        which would overcount on stage retries.
        """
        columns = list(columns)
        df = df.withColumn("_kept", F.lit(True))
        step_metrics = []
        for step_number, (name, step) in enumerate(self.steps.items(), start=1):
            df = step.transform(df)
            if (train_filter := step.keeps(df)) is not None:
                df = df.withColumn(
                    "_kept", F.col("_kept") & (~in_split(TRAIN) | train_filter)
                )
            n_missing = count_missing(
                df, [column for column in columns if column in df.columns]
            )
            missing_col = f"_missing_{step_number}"
            df = df.withColumn(missing_col, F.when(F.col("_kept"), n_missing))
            step_metrics.append(
                F.struct(
                    F.lit(step_number),
                    F.lit(name),
                    F.count(missing_col),
                    F.sum(missing_col),
                )
            )

        spark = df.sparkSession
        splits_df = create_local_df(
            spark, [(split,) for split in SPLITS], f"{SPLIT} string"
        )
        split_metrics = (
            union_all([df, splits_df])
            .groupBy(SPLIT)
            .agg(F.array(step_metrics).alias("steps"))
        )
        audit_df = split_metrics.select(
            SPLIT, F.inline("steps").alias("step", "stage", "n_rows", "n_null_cells")
        )
        return audit_df.fillna(0, "n_null_cells").select(
            "step", SPLIT, "stage", "n_rows", "n_null_cells"
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state of all steps, with the stage name in ``component``."""
        state_dfs = [
            step.describe(spark).withColumn("component", F.lit(name))
            for name, step in self.steps.items()
        ]
        return union_all(
            [
                create_local_df(spark, [], f"component string, {STATE_SCHEMA}"),
                *state_dfs,
            ]
        )
