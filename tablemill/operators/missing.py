"""Count, drop and impute missing values. NaN and infinities are treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import Materialized, materialize
from tablemill.functions.numeric import count_missing, finite, nullify_non_finite
from tablemill.operators.preparation import (
    MultiHoldoutStage,
    Stage,
    Step,
    build_state_table,
)
from tablemill.operators.splitting import Holdouts
from tablemill.primitives.counts import compute_modes
from tablemill.primitives.lookup import lookup_join
from tablemill.primitives.moments import ColumnSummary, summarize
from tablemill.primitives.quantiles import quantiles, quantiles_by_group


@dataclass(frozen=True)
class NullNonFinite(Step):
    """Replace NaN and infinities with null."""

    columns: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: nullify_non_finite(df, name) for name in self.columns}
        )


@dataclass(frozen=True)
class CountMissing(Step):
    """Add a per-row count of the values that are missing at this point in the pipeline."""

    columns: Sequence[str]
    output: str

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, count_missing(df, self.columns))


@dataclass(frozen=True)
class DropMissing(Step):
    """Drop training rows with any missing value or, if ``min_present`` is set, with fewer non-missing values."""

    columns: Sequence[str]
    min_present: int | None = None

    def n_present(self, df: DataFrame) -> Column:
        return len(self.columns) - count_missing(df, self.columns)

    def keeps(self, df: DataFrame) -> Column:
        return self.n_present(df) >= (
            len(self.columns) if self.min_present is None else self.min_present
        )


@dataclass(frozen=True)
class FillMissing(Step):
    """Fill missing values with one constant per column. A fill value of ``None`` leaves them null.

    If ``indicators`` is set, ``<column>_missing`` is 1 where the value was missing, which preserves that information.
    ``statistic`` labels the fill values in the state table.
    """

    values: Mapping[str, Any]
    indicators: bool = False
    as_double: bool = False
    statistic: str = "constant"

    def transform(self, df: DataFrame) -> DataFrame:
        cleaned_cols = {
            name: finite(name) if self.as_double else nullify_non_finite(df, name)
            for name in self.values
        }
        output_cols = {
            name: F.coalesce(col, F.lit(self.values[name]))
            for name, col in cleaned_cols.items()
        }
        if self.indicators:
            output_cols |= {
                f"{name}_missing": col.isNull().cast("int")
                for name, col in cleaned_cols.items()
            }
        return df.withColumns(output_cols)

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_state_table(
            spark,
            [(name, self.statistic, value) for name, value in self.values.items()],
        )


@dataclass(frozen=True)
class MeanImputer(Stage):
    """Impute with the training mean, or with ``fallback`` if a column has no training values."""

    columns: Sequence[str]
    fallback: float | None = None

    def fit(self, train_df: DataFrame) -> FillMissing:
        return build_mean_fill(summarize(train_df, self.columns), self.fallback)


def build_mean_fill(
    summaries: Mapping[str, ColumnSummary], fallback: float | None = None
) -> FillMissing:
    means = {
        name: summary.mean if summary.n_values else fallback
        for name, summary in summaries.items()
    }
    return FillMissing(means, as_double=True, statistic="mean")


@dataclass(frozen=True)
class MedianImputer(Stage, MultiHoldoutStage):
    """Impute with the training median, or with ``fallback`` if a column has no training values."""

    columns: Sequence[str]
    fallback: float | None = None
    exact: bool = True

    def fit(self, train_df: DataFrame) -> FillMissing:
        column_quantiles = quantiles(train_df, self.columns, [0.5], self.exact)
        medians = {
            name: median[0] if median else self.fallback
            for name, median in column_quantiles.items()
        }
        return FillMissing(medians, as_double=True, statistic="median")

    def fit_and_apply_each(self, df: DataFrame, holdouts: Holdouts) -> DataFrame:
        holdout_medians = quantiles_by_group(
            df.where(holdouts.trains),
            self.columns,
            [0.5],
            holdouts.number,
            holdouts.count,
        )

        def get_median(name: str) -> Column:
            return holdouts.own(
                medians[name][0] if medians[name] else self.fallback
                for medians in holdout_medians
            )

        return df.withColumns(
            {name: F.coalesce(finite(name), get_median(name)) for name in self.columns}
        )


@dataclass(frozen=True)
class ModeImputer(Stage):
    """Impute string or numeric columns with the training mode (smallest value on a tie), preserving their types."""

    columns: Sequence[str]

    def fit(self, train_df: DataFrame) -> FillMissing:
        return FillMissing(compute_modes(train_df, self.columns), statistic="mode")


@dataclass(frozen=True)
class FillByGroup(Step):
    """Fill missing values from a lookup table of group means, falling back to ``overall``."""

    by: str
    groups: Materialized
    overall: FillMissing

    def transform(self, df: DataFrame) -> DataFrame:
        filled_cols = {
            name: F.coalesce(finite(name), F.col("_means")[name])
            for name in self.overall.values
        }
        joined_df = lookup_join(df, self.groups, [self.by]).withColumns(filled_cols)
        return self.overall.transform(joined_df.select(df.columns))

    def describe(self, spark: SparkSession) -> DataFrame:
        means_df = self.groups.rows.select(
            F.concat(F.lit("mean:"), self.by).alias("item"), "_means.*"
        )
        state_df = means_df.unpivot(
            "item", list(self.overall.values), "field_name", "state_value"
        )
        return self.overall.describe(spark).unionByName(
            state_df.dropna(subset="item"), True
        )


@dataclass(frozen=True)
class GroupMeanImputer(Stage):
    """Impute with the training mean of the row's group, falling back to the overall training mean.

    There is no limit on the number of groups. ``by`` must not be the label, which is unavailable at inference time.
    """

    columns: Sequence[str]
    by: str

    def fit(self, train_df: DataFrame) -> FillByGroup:
        means = F.struct([F.avg(finite(name)).alias(name) for name in self.columns])
        counts = F.struct([F.count(finite(name)).alias(name) for name in self.columns])
        group_stats = materialize(
            train_df.groupBy(self.by).agg(
                means.alias("_means"), counts.alias("_counts")
            )
        )

        def pooled_mean(name: str) -> Column:
            count = F.col("_counts")[name]
            return F.try_divide(
                F.sum(F.col("_means")[name] * count), F.sum(count)
            ).alias(name)

        overall_means = (
            group_stats.rows.agg(*map(pooled_mean, self.columns)).first().asDict()
        )
        return FillByGroup(
            self.by,
            group_stats,
            FillMissing(overall_means, as_double=True, statistic="mean"),
        )


def fill_and_count(df: DataFrame, step: Step, columns: Sequence[str]) -> DataFrame:
    """Apply an imputation step and add ``n_filled``, the number of values it filled in each row."""
    filled_df = step.transform(CountMissing(columns, "n_filled").transform(df))
    return filled_df.withColumn(
        "n_filled", F.col("n_filled") - count_missing(filled_df, columns)
    )
