"""Feature scaling: invertible transforms, min-max normalization and standardization."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numeric import all_finite, finite
from tablemill.operators.preparation import Stage, Step, build_pair_state_table
from tablemill.primitives.moments import ColumnSummary, summarize
from tablemill.sources.artifacts import Savable


class Invertible(ABC, Savable):
    """An invertible transform, so that predictions can be converted back to the label's original scale."""

    @abstractmethod
    def forward(self, value: Column) -> Column:
        """Apply the transform, returning null for values outside its domain."""

    @abstractmethod
    def inverse(self, value: Column) -> Column:
        """Apply the inverse transform to recover the original value."""


@dataclass(frozen=True)
class Log1p(Invertible):
    def forward(self, value: Column) -> Column:
        return F.log1p(value)

    def inverse(self, value: Column) -> Column:
        return F.expm1(value)


@dataclass(frozen=True)
class SquareRoot(Invertible):
    def forward(self, value: Column) -> Column:
        return F.when(value >= 0, F.sqrt(value))

    def inverse(self, value: Column) -> Column:
        return value * value


@dataclass(frozen=True)
class Affine(Invertible):
    factor: float = 1.0
    offset: float = 0.0

    def forward(self, value: Column) -> Column:
        return value * self.factor + self.offset

    def inverse(self, value: Column) -> Column:
        return F.try_divide(value - self.offset, F.lit(self.factor))


@dataclass(frozen=True)
class TransformNumeric(Step):
    """Apply a transform to each column, in place unless ``outputs`` maps it to an output column."""

    functions: Mapping[str, Invertible]
    outputs: Mapping[str, str] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.outputs.get(name, name): f.forward(finite(name))
                for name, f in self.functions.items()
            }
        )

    def restored(self, column: str) -> Column:
        """Recover a column's original value by inverting its transform."""
        return self.functions[column].inverse(F.col(self.outputs.get(column, column)))


def _rescale(column: str, offset: float, scale: float | None) -> Column:
    """Compute ``(x - offset) / scale``. With no scale the column is uninformative, so its finite values become 0."""
    return (
        (finite(column) - offset) / scale
        if scale
        else F.when(all_finite([column]), 0.0)
    )


@dataclass(frozen=True)
class Normalize(Step):
    """Scale each column's range to [0, 1], without clipping. A column whose range is ``None`` becomes null."""

    ranges: Mapping[str, tuple[float, float] | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (
                    _rescale(name, bounds[0], bounds[1] - bounds[0])
                    if bounds
                    else F.lit(None).cast("double")
                )
                for name, bounds in self.ranges.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_pair_state_table(spark, self.ranges, ("min", "max"))


@dataclass(frozen=True)
class MinMaxScaler(Stage):
    """Fit min-max normalization using each column's range in the training data."""

    columns: Sequence[str]

    def fit(self, train_df: DataFrame) -> Normalize:
        return build_range_normalizer(summarize(train_df, self.columns))


def build_range_normalizer(summaries: Mapping[str, ColumnSummary]) -> Normalize:
    return Normalize(
        {
            name: (s.min_value, s.max_value) if s.n_values else None
            for name, s in summaries.items()
        }
    )


@dataclass(frozen=True)
class Standardize(Step):
    """Subtract each column's mean and divide by its sample standard deviation, both stored in ``moments``."""

    moments: Mapping[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: _rescale(name, mean, sd)
                for name, (mean, sd) in self.moments.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_pair_state_table(spark, self.moments, ("mean", "sd"))


@dataclass(frozen=True)
class StandardScaler(Stage):
    """Fit standardization using each column's mean and sample standard deviation in the training data."""

    columns: Sequence[str]

    def fit(self, train_df: DataFrame) -> Standardize:
        return Standardize(
            {
                name: (s.mean, s.sd)
                for name, s in summarize(train_df, self.columns).items()
            }
        )
