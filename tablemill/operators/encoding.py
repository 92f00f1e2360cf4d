"""Categorical encoders that use declared levels or levels learned from training data. String matching is exact."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.errors import SizeLimitError
from tablemill.execution import Materialized, checkpoint, union_all
from tablemill.functions.categorical import (
    cyclical_angle,
    indicator,
    level_at,
    level_index,
    one_hot_vector,
)
from tablemill.operators.preparation import Stage, Step, build_state_table
from tablemill.primitives.counts import VALUE, unpivot_as_text
from tablemill.primitives.lookup import lookup_join
from tablemill.primitives.ranking import POSITION_COL, add_global_row_numbers

UNSEEN_INDEX = -1
MAX_INLINE_LEVELS = 256

Levels = Mapping[str, Sequence[str]]


def _build_levels_table(spark: SparkSession, levels: Levels) -> DataFrame:
    entries = [
        (name, level, index)
        for name, values in levels.items()
        for index, level in enumerate(values)
    ]
    return build_state_table(spark, entries)


@dataclass(frozen=True)
class EncodeOrdinal(Step):
    """Replace each value with its 0-based index in the declared levels. Undeclared values become null."""

    levels: Levels

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: level_index(F.col(name), levels)
                for name, levels in self.levels.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return _build_levels_table(spark, self.levels)


@dataclass(frozen=True)
class EncodeCyclic(Step):
    """Encode cyclical features as ``<prefix>_sin`` and ``<prefix>_cos``, so e.g. December is adjacent to January.

    The prefix defaults to the column name and can be overridden in ``prefixes``. Undeclared values produce nulls.
    """

    levels: Levels
    prefixes: Mapping[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> list[str]:
        return [
            f"{self.prefixes.get(name, name)}_{suffix}"
            for name in self.levels
            for suffix in ("sin", "cos")
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        angles = [
            cyclical_angle(F.col(name), levels) for name, levels in self.levels.items()
        ]
        values = [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]
        return df.withColumns(dict(zip(self.outputs, values)))

    def describe(self, spark: SparkSession) -> DataFrame:
        return _build_levels_table(spark, self.levels)


@dataclass(frozen=True)
class OneHotColumns(Step):
    """Add one 0/1 indicator column per entry in ``outputs``, which maps output names to ``(column, level)``.

    If ``known`` lists a column's levels, null or unlisted values produce null indicators instead of 0.
    """

    outputs: Mapping[str, tuple[str, str]]
    known: Levels = field(default_factory=dict)

    @classmethod
    def numbered(cls, levels: Levels, known: Levels | None = None) -> OneHotColumns:
        """Create the step with outputs named ``<column>_<index>``, so levels may contain any characters."""
        outputs = {
            f"{name}_{i}": (name, level)
            for name, values in levels.items()
            for i, level in enumerate(values)
        }
        return cls(outputs, known or {})

    def transform(self, df: DataFrame) -> DataFrame:
        def build_indicator(name: str, level: str) -> Column:
            if name not in self.known:
                return indicator(name, level)
            return F.when(
                level_index(F.col(name), self.known[name]).isNotNull(),
                indicator(name, level),
            )

        return df.withColumns(
            {
                output: build_indicator(*source)
                for output, source in self.outputs.items()
            }
        )


@dataclass(frozen=True)
class OneHotVector(Step):
    """Add a single array with a 0/1 indicator for each declared level of each column, in declaration order."""

    levels: Levels
    output: str

    def transform(self, df: DataFrame) -> DataFrame:
        indicators = [
            indicator(name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]
        return df.withColumn(self.output, F.array(indicators))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the column and level for each array index."""
        column_levels = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return build_state_table(
            spark, [(*pair, index) for index, pair in enumerate(column_levels)]
        )


@dataclass(frozen=True)
class CountUndeclared(Step):
    """Add a per-row count of values that are null or not in their column's declared levels."""

    levels: Levels
    output: str

    def transform(self, df: DataFrame) -> DataFrame:
        undeclared_flags = [
            F.when(F.col(name).isin(*levels), 0).otherwise(1)
            for name, levels in self.levels.items()
        ]
        return df.withColumn(self.output, sum(undeclared_flags, F.lit(0)))


@dataclass(frozen=True)
class Vocabulary(Step):
    """Map learned levels to their indexes. Unseen values map to -1, and nulls stay null.

    A column's levels are either a small list inlined in the query plan (``short``), or a lookup table of
    ``_level`` and ``_index`` of any size, which is joined (``long``). Indexes overwrite the input column unless
    ``outputs`` maps it to another name.
    """

    short: Levels
    long: Mapping[str, Materialized]
    outputs: Mapping[str, str] = field(default_factory=dict)

    def size(self, column: str) -> int:
        return (
            len(self.short[column]) if column in self.short else self.long[column].count
        )

    def transform(self, df: DataFrame) -> DataFrame:
        raw_indexes = {
            name: level_index(F.col(name), levels)
            for name, levels in self.short.items()
        }
        joined_df = df
        for name, table in self.long.items():
            joined_df = lookup_join(
                joined_df.withColumn("_level", F.col(name).cast("string")),
                table,
                ["_level"],
            )
            joined_df = joined_df.withColumnRenamed("_index", f"_index_{name}")
            raw_indexes[name] = F.col(f"_index_{name}")
        indexes = {
            self.outputs.get(name, name): F.when(
                F.col(name).isNotNull(),
                F.coalesce(index, F.lit(UNSEEN_INDEX)).cast("bigint"),
            )
            for name, index in raw_indexes.items()
        }
        return joined_df.withColumns(indexes).select(
            *dict.fromkeys([*df.columns, *indexes])
        )

    def decode(
        self, df: DataFrame, column: str, index_col: str, output: str
    ) -> DataFrame:
        """Map the indexes in ``index_col`` back to the levels of ``column``. Both -1 and null decode to null."""
        if column in self.short:
            return df.withColumn(
                output, level_at(F.col(index_col).try_cast("int"), self.short[column])
            )
        joined_df = lookup_join(
            df.withColumn("_index", F.col(index_col).cast("bigint")),
            self.long[column],
            ["_index"],
        )
        return joined_df.withColumn(output, F.col("_level")).drop("_index", "_level")

    def describe(self, spark: SparkSession) -> DataFrame:
        state_dfs = [
            table.rows.select(
                F.lit(name).alias("field_name"),
                F.col("_level").alias("item"),
                F.col("_index").cast("double").alias("state_value"),
            )
            for name, table in self.long.items()
        ]
        return union_all([_build_levels_table(spark, self.short), *state_dfs])


@dataclass(frozen=True)
class IndexEncoder(Stage):
    """Assign a 0-based index to each column's distinct training values, with no limit on cardinality.

    Values are ordered by descending frequency, then by code point. If ``by_frequency`` is false, they are
    ordered by code point only.
    """

    columns: Sequence[str]
    by_frequency: bool = True
    outputs: Mapping[str, str] = field(default_factory=dict)
    inline_levels: int = MAX_INLINE_LEVELS

    def fit(self, train_df: DataFrame) -> Vocabulary:
        values_df = unpivot_as_text(train_df, self.columns).dropna(subset=VALUE)
        counts_df = checkpoint(values_df.groupBy("field_name", VALUE).count())
        order_by = (
            [F.desc("count"), F.col(VALUE)] if self.by_frequency else [F.col(VALUE)]
        )

        rank = F.row_number().over(Window.partitionBy("field_name").orderBy(order_by))
        ranked_df = counts_df.select(rank.alias("place"), "field_name", VALUE)
        levels = {name: [] for name in self.columns}
        for _, name, level in sorted(
            ranked_df.where(F.col("place") <= self.inline_levels + 1).collect()
        ):
            levels[name].append(level)

        inlined_levels = {
            name: values
            for name, values in levels.items()
            if len(values) <= self.inline_levels
        }
        lookup_tables = {}
        for name in self.columns:
            if name not in inlined_levels:
                numbered = add_global_row_numbers(
                    counts_df.where(F.col("field_name") == name), order_by
                )
                lookup_df = numbered.rows.select(
                    F.col(VALUE).alias("_level"),
                    (F.col(POSITION_COL) - 1).alias("_index"),
                )
                lookup_tables[name] = dataclasses.replace(numbered, rows=lookup_df)
        return Vocabulary(inlined_levels, lookup_tables, self.outputs)


@dataclass(frozen=True)
class LearnedOneHot(Step):
    """Add a one-hot array from a learned vocabulary. Null and unseen values produce all zeros."""

    column: str
    output: str
    vocabulary: Vocabulary

    def transform(self, df: DataFrame) -> DataFrame:
        vector = one_hot_vector(F.col(self.output), self.vocabulary.size(self.column))
        return self.vocabulary.transform(df).withColumn(self.output, vector)

    def describe(self, spark: SparkSession) -> DataFrame:
        return self.vocabulary.describe(spark)


@dataclass(frozen=True)
class OneHotEncoder(Stage):
    """Fit a one-hot array encoding for a column. Levels are in code point order, and none is dropped."""

    column: str
    output: str

    def fit(self, train_df: DataFrame) -> LearnedOneHot:
        indexer = IndexEncoder(
            [self.column], by_frequency=False, outputs={self.column: self.output}
        )
        return LearnedOneHot(self.column, self.output, indexer.fit(train_df))


@dataclass(frozen=True)
class IndicatorEncoder(Stage):
    """Fit one 0/1 indicator column per level, in code point order. Raises if a column exceeds ``max_levels``."""

    columns: Sequence[str]
    max_levels: int = 100

    def fit(self, train_df: DataFrame) -> OneHotColumns:
        vocabulary = IndexEncoder(
            self.columns, by_frequency=False, inline_levels=self.max_levels
        ).fit(train_df)
        if vocabulary.long:
            raise SizeLimitError(
                f"more than {self.max_levels} levels in {', '.join(vocabulary.long)}"
            )
        return OneHotColumns.numbered(vocabulary.short)
