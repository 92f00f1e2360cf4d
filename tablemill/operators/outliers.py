"""Flag outliers, drop training rows that contain them, or clamp them. Missing values are never outliers."""

from __future__ import annotations

import operator
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numeric import clamp, count_true, finite
from tablemill.operators.preparation import (
    MultiHoldoutStage,
    Stage,
    Step,
    build_pair_state_table,
)
from tablemill.operators.splitting import Holdouts
from tablemill.primitives.moments import summarize
from tablemill.primitives.quantiles import quantiles, quantiles_by_group


class Fences(Step):
    """A fitted outlier detection rule. As a step, it drops training rows that contain an outlier."""

    @abstractmethod
    def breaches(self) -> dict[str, Column]:
        """Return an outlier flag for each column that has a rule. The flag is null for missing values."""

    def keeps(self, df: DataFrame) -> Column:
        return ~reduce(operator.or_, self.breaches().values(), F.lit(False)).eqNullSafe(
            True
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``n_outliers`` and ``outlier_fields``, a comma-separated list of the columns with outliers."""
        outlier_flags = self.breaches()
        names = F.concat_ws(
            ",",
            *[F.when(is_outlier, name) for name, is_outlier in outlier_flags.items()],
        )
        return df.withColumns(
            {
                "n_outliers": count_true(list(outlier_flags.values())),
                "outlier_fields": names,
            }
        )


@dataclass(frozen=True)
class ZScoreFences(Fences):
    """Detect values strictly more than ``threshold`` standard deviations from the mean.

    ``moments`` maps each column to its mean and standard deviation.
    """

    moments: Mapping[str, tuple[float, float]]
    threshold: float

    def breaches(self) -> dict[str, Column]:
        return {
            name: F.abs(finite(name) - mean) > self.threshold * sd
            for name, (mean, sd) in self.moments.items()
        }

    def outlying_cells(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per outlier with the key, ``field_name``, ``field_value`` and signed ``z_score``."""
        structs = []
        for name, is_outlier in self.breaches().items():
            value, (mean, sd) = finite(name), self.moments[name]
            structs.append(
                F.when(is_outlier, F.struct(F.lit(name), value, (value - mean) / sd))
            )
        outliers = F.array(structs).cast(
            "array<struct<field_name: string, field_value: double, z_score: double>>"
        )
        return (
            df.where(~self.keeps(df))
            .select(key, F.inline(outliers))
            .dropna(subset="field_name")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_pair_state_table(spark, self.moments, ("mean", "sd"))


@dataclass(frozen=True)
class ZScoreOutliers(Stage):
    """Fit outlier bounds from the training mean and sample standard deviation, skipping columns with no variance."""

    columns: Sequence[str]
    threshold: float = 3.0

    def fit(self, train_df: DataFrame) -> ZScoreFences:
        summaries = summarize(train_df, self.columns)
        return ZScoreFences(
            {name: (s.mean, s.sd) for name, s in summaries.items() if s.sd},
            self.threshold,
        )


@dataclass(frozen=True)
class RangeFences(Fences):
    """Detect values strictly outside each column's bounds."""

    bounds: Mapping[str, tuple[float, float]]

    def breaches(self) -> dict[str, Column]:
        return {
            name: ~finite(name).between(low, high)
            for name, (low, high) in self.bounds.items()
        }

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_pair_state_table(spark, self.bounds, ("low", "high"))


@dataclass(frozen=True)
class QuartileOutliers(Stage):
    """Fit Tukey fences at ``reach`` times the interquartile range (IQR) beyond the training quartiles."""

    columns: Sequence[str]
    reach: float = 1.5
    exact: bool = True

    def fit(self, train_df: DataFrame) -> RangeFences:
        bounds = {}
        for name, quartiles in quantiles(
            train_df, self.columns, [0.25, 0.75], self.exact
        ).items():
            if quartiles:
                q1, q3 = quartiles
                margin = self.reach * (q3 - q1)
                bounds[name] = (q1 - margin, q3 + margin)
        return RangeFences(bounds)


@dataclass(frozen=True)
class Clamp(Step):
    """Cast columns to double and clamp them to their bounds. Columns with ``None`` bounds are not clamped."""

    bounds: Mapping[str, tuple[float, float] | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: clamp(name, *bounds) if bounds else finite(name)
                for name, bounds in self.bounds.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_pair_state_table(spark, self.bounds, ("low", "high"))


@dataclass(frozen=True)
class QuantileClipper(Stage, MultiHoldoutStage):
    """Winsorize columns by clamping them to lower and upper quantiles of the training data."""

    columns: Sequence[str]
    low: float = 0.01
    high: float = 0.99
    exact: bool = True

    def fit(self, train_df: DataFrame) -> Clamp:
        return Clamp(
            quantiles(train_df, self.columns, [self.low, self.high], self.exact)
        )

    def fit_and_apply_each(self, df: DataFrame, holdouts: Holdouts) -> DataFrame:
        train_df = df.where(holdouts.trains)
        probabilities = [self.low, self.high]
        holdout_bounds = quantiles_by_group(
            train_df, self.columns, probabilities, holdouts.number, holdouts.count
        )

        def clamp_column(name: str) -> Column:
            low, high = map(
                holdouts.own,
                zip(*(bounds[name] or (None, None) for bounds in holdout_bounds)),
            )
            return F.when(
                finite(name).isNotNull(), F.least(F.greatest(finite(name), low), high)
            )

        return df.withColumns({name: clamp_column(name) for name in self.columns})
