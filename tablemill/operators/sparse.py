"""Sparse one-hot encoding for high-cardinality categorical columns.

Each distinct training value of each column gets a unique slot, its index in a shared feature vector. A row has at most
one active slot per column, so the vector is stored as a single slot index per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numeric import all_finite, finite
from tablemill.operators.encoding import IndexEncoder, Vocabulary
from tablemill.operators.preparation import Stage, Step


@dataclass(frozen=True)
class EncodeSlots(Step):
    """Encode values as slot indices, ordered by column and then by code point. Null and unseen values become null."""

    columns: Sequence[str]
    vocabulary: Vocabulary

    @property
    def size(self) -> int:
        return sum(map(self.vocabulary.size, self.columns))

    def transform(self, df: DataFrame) -> DataFrame:
        offsets = accumulate(map(self.vocabulary.size, self.columns), initial=0)
        slots = {
            name: F.when(F.col(name) >= 0, F.col(name) + offset)
            for name, offset in zip(self.columns, offsets)
        }
        return self.vocabulary.transform(df).withColumns(slots)

    def describe(self, spark: SparkSession) -> DataFrame:
        return self.vocabulary.describe(spark)


@dataclass(frozen=True)
class SlotEncoder(Stage):
    """Fit a slot index for every distinct value. No values are merged or dropped, and the vocabulary is unbounded."""

    columns: Sequence[str]

    def fit(self, train_df: DataFrame) -> EncodeSlots:
        return EncodeSlots(
            self.columns, IndexEncoder(self.columns, by_frequency=False).fit(train_df)
        )


@dataclass(frozen=True)
class AssembleSparse(Step):
    """Add a sparse vector (``size``, ``indices``, nonzero ``values``) of the numeric features followed by the slots.

    The vector is null if any numeric feature is missing. Categorical columns remain encoded as slot indices.
    """

    numbers: Sequence[str]
    slots: EncodeSlots
    output: str

    def transform(self, df: DataFrame) -> DataFrame:
        slot_offset = len(self.numbers)
        pairs = [
            (F.lit(index), finite(name)) for index, name in enumerate(self.numbers)
        ]
        pairs += [
            (F.col(name) + slot_offset, F.lit(1.0)) for name in self.slots.columns
        ]
        entries = [
            F.struct(index.cast("bigint").alias("index"), value.alias("value"))
            for index, value in pairs
        ]
        nonzero = F.filter(
            F.array(entries),
            lambda entry: entry["index"].isNotNull() & (entry["value"] != 0),
        )
        size = F.lit(slot_offset + self.slots.size).cast("bigint").alias("size")
        vector = F.struct(
            size, nonzero["index"].alias("indices"), nonzero["value"].alias("values")
        )
        return self.slots.transform(df).withColumn(
            self.output, F.when(all_finite(self.numbers), vector)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return self.slots.describe(spark)


@dataclass(frozen=True)
class SparseAssembler(Stage):
    """Fit a step that assembles numeric and high-cardinality categorical columns into one sparse vector."""

    numbers: Sequence[str]
    categories: Sequence[str]
    output: str = "features"

    def fit(self, train_df: DataFrame) -> AssembleSparse:
        return AssembleSparse(
            self.numbers, SlotEncoder(self.categories).fit(train_df), self.output
        )
