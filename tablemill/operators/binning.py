"""Binning of numeric columns. Bins are zero-indexed and right-closed, so equal values always fall in the same bin."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numeric import bin_index
from tablemill.operators.domains import NullOutOfRange
from tablemill.operators.preparation import Stage, Step, build_state_table
from tablemill.primitives.moments import ColumnSummary, summarize
from tablemill.primitives.quantiles import compute_order_statistics


@dataclass(frozen=True)
class BinByEdges(Step):
    """Map each value to its bin index, the count of edges strictly below it, or to null if the edges are ``None``.

    ``outputs`` maps input columns to output columns. Columns not listed there are overwritten.
    """

    edges: Mapping[str, Sequence[float] | None]
    outputs: Mapping[str, str] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.outputs.get(name, name): (
                    F.lit(None).cast("int") if edges is None else bin_index(name, edges)
                )
                for name, edges in self.edges.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        entries = [
            (name, f"edge_{i}", edge)
            for name, edges in self.edges.items()
            for i, edge in enumerate(edges or (), start=1)
        ]
        return build_state_table(spark, entries)


@dataclass(frozen=True)
class BinLabel(Step):
    """Bin a numeric label into classes, with null outside the ``valid`` range. No-op if the label column is missing."""

    label: str
    edges: Sequence[float]
    valid: tuple[float | None, float | None] = (None, None)

    def transform(self, df: DataFrame) -> DataFrame:
        if self.label not in df.columns:
            return df
        return BinByEdges({self.label: self.edges}).transform(
            NullOutOfRange({self.label: self.valid}).transform(df)
        )


@dataclass(frozen=True)
class EqualWidthBinner(Stage):
    """Fit equal-width bins over the range of the training data. A constant column gets a single bin."""

    columns: Sequence[str]
    bins: int = 10
    outputs: Mapping[str, str] = field(default_factory=dict)

    def fit(self, train: DataFrame) -> BinByEdges:
        summaries = summarize(train, self.columns)
        return BinByEdges(
            {name: self._edges(summary) for name, summary in summaries.items()},
            self.outputs,
        )

    def _edges(self, summary: ColumnSummary) -> list[float] | None:
        if not summary.n_values:
            return None
        min_value = Fraction(summary.min_value)
        width = (Fraction(summary.max_value) - min_value) / self.bins
        return (
            [_floor_to_double(min_value + i * width) for i in range(1, self.bins)]
            if width
            else []
        )


def _floor_to_double(edge: Fraction) -> float:
    """Return the largest double that does not exceed the exact edge, so rounding never changes a value's bin."""
    nearest = float(edge)
    return nearest if nearest <= edge else math.nextafter(nearest, -math.inf)


@dataclass(frozen=True)
class EqualFrequencyBinner(Stage):
    """Fit bin edges at the ``i / bins`` quantiles of the training values. Duplicate edges are dropped.

    A column without training values gets the ``fallback`` edges.
    """

    columns: Sequence[str]
    bins: int = 10
    outputs: Mapping[str, str] = field(default_factory=dict)
    fallback: Sequence[float] | None = None

    def fit(self, train: DataFrame) -> BinByEdges:
        def get_quantile_ranks(n_values: int) -> list[int]:
            return [
                math.ceil(Fraction(i * n_values, self.bins)) - 1
                for i in range(1, self.bins)
            ]

        stats = compute_order_statistics(train, self.columns, get_quantile_ranks)
        edges = {
            name: sorted(set(s.at_rank.values())) if s.n_values else self.fallback
            for name, s in stats.items()
        }
        return BinByEdges(edges, self.outputs)
