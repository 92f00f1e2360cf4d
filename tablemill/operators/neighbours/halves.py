"""Similarity sums for integer scores, factorised over two halves of the axes.

The squared distance between two points is ``a + b``, the integer contributions of their *head* and *tail* axes. To
double precision, the similarity matrix over all ``a`` and ``b`` has a symmetric low-rank factorisation. Sources that
share a head are therefore aggregated once per distinct tail, and each target then sums one term per distinct head. The
cost is the number of entries times the number of distinct halves, which is bounded by the score range regardless of
row count: nine scores from 1 to 10 have 10^9 combinations, but only 110,000 halves.

A factorised term costs much more than a pairwise similarity, so tiles with few repeated halves fall back to pairwise
summation, which gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import TASK_COLUMN, group_by_task, get_task_slots
from tablemill.operators.neighbours.kernels import (
    as_matrix,
    similarity_sums,
    sums_by_halves,
)

_MAX_SQUARED_DISTANCE = 1 << 18
_BLOCK_SIZE_FACTOR = 8
_TILES_PER_SLOT = 2
_PAIRS_PER_TERM = 25


@dataclass(frozen=True)
class ScoreGrid:
    """A grid of points with integer coordinates from ``low`` to ``high`` on every axis."""

    head: Sequence[str]
    tail: Sequence[str]
    low: int
    high: int

    @classmethod
    def spanning(cls, axes: Sequence[str], low: int, high: int) -> ScoreGrid:
        """Split the axes into head and tail. Unused values add no cost, so the range can be wider than the data."""
        n_head_axes = math.ceil(len(axes) / 2)
        if (
            len(axes) < 2
            or high < low
            or n_head_axes * (high - low) ** 2 > _MAX_SQUARED_DISTANCE
        ):
            raise ConfigError(
                f"{len(axes)} scores from {low} to {high} can't be summed by halves"
            )
        return cls(axes[:n_head_axes], axes[n_head_axes:], low, high)

    def holds(self) -> Column:
        """Return a boolean column indicating whether each entry lies on the grid."""
        values = [F.col(name) for name in (*self.head, *self.tail)]
        return F.array_min(
            F.array(
                [
                    value.between(self.low, self.high) & (value == F.rint(value))
                    for value in values
                ]
            )
        )

    def similarity_sums(
        self, entries: DataFrame, n_entries: int, block_rows: int
    ) -> DataFrame:
        """Return partial sums of each entry's similarity to other entries' rows, for ``same`` and ``other`` labels.

        Each task processes the sources of one head block and the targets of one tail block. Its cost is subquadratic in
        the block size, so blocks hold a fixed multiple of ``block_rows``, which reduces the replication of entries.
        """
        min_blocks = math.ceil(
            math.sqrt(_TILES_PER_SLOT * get_task_slots(entries.sparkSession))
        )
        n_blocks = max(
            min_blocks, math.ceil(n_entries / (_BLOCK_SIZE_FACTOR * block_rows))
        )
        head_block, tail_block = (
            F.pmod(F.xxhash64(*axes), F.lit(n_blocks))
            for axes in (self.head, self.tail)
        )
        other_block = F.col("partner")
        is_source = F.col("is_source")
        tile_id = F.when(is_source, head_block * n_blocks + other_block).otherwise(
            other_block * n_blocks + tail_block
        )
        exploded_df = entries.withColumn("is_source", F.explode(F.lit([True, False])))
        tiles_df = exploded_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        ).select(
            "entry",
            self._steps(self.head).alias("head"),
            self._steps(self.tail).alias("tail"),
            F.col("_label").alias("label"),
            "weight",
            "is_source",
            tile_id.cast("int").alias(TASK_COLUMN),
        )
        return group_by_task(tiles_df, n_blocks**2).applyInArrow(
            tile_sums, "entry bigint, same double, other double"
        )

    def _steps(self, axes: Sequence[str]) -> Column:
        """Return the scores as offsets from ``low``. Casting to int halves their size in a tile."""
        return F.array([(F.col(name) - self.low).cast("int") for name in axes])


def tile_sums(tile: pa.Table) -> pa.Table:
    """Compute similarity sums for a tile's targets, using the cheaper of the factorised and pairwise methods."""
    is_source = np.asarray(tile["is_source"])
    heads = tile["head"].filter(is_source)
    tails = tile["tail"].filter(~is_source)
    n_terms = len(heads) * _count_distinct(tails) + len(tails) * _count_distinct(heads)
    return (
        sums_by_pairs(tile)
        if len(heads) * len(tails) < _PAIRS_PER_TERM * n_terms
        else sums_by_halves(tile)
    )


def sums_by_pairs(tile: pa.Table) -> pa.Table:
    """Compute the same result as :func:`sums_by_halves` by evaluating every source-target pair."""
    is_source = np.asarray(tile["is_source"])
    entry_ids = np.asarray(tile["entry"])
    points = np.vstack([as_matrix(tile["head"]), as_matrix(tile["tail"])])
    point_array = pa.FixedSizeListArray.from_arrays(points.T.ravel(), len(points))
    sums = similarity_sums(
        tile.append_column("point", point_array).append_column(
            "side", [np.where(is_source, -1, 1)]
        )
    )
    self_similarity = np.asarray(tile["weight"]) * np.isin(
        entry_ids, entry_ids[is_source]
    )
    columns = {
        "entry": entry_ids,
        "same": np.asarray(sums["same"]) - self_similarity,
        "other": sums["other"],
    }
    return pa.table(columns).filter(~is_source)


def _count_distinct(vectors: pa.ChunkedArray) -> int:
    return np.unique(as_matrix(vectors), axis=1).shape[1] if len(vectors) else 0
