"""Score how typical each row is of its class and select the most typical rows.

Typicality is defined over all pairs of rows, but the pairs are never materialized as rows. Duplicate rows are first
aggregated into weighted entries. When only the top rows are needed, :func:`find_most_typical` computes similarity sums
for very few entries. To score every row, the caller chooses one of two strategies.

* **Tiles** (default): each task takes two blocks of entries and returns two sums per entry. This is exact and the
  arithmetic is fast, but the cost is quadratic in the number of entries.
* **Halves**: for integer scores in a declared range, the axes are split in two. Each entry is compared with distinct
  half-vectors instead of other entries, so the cost becomes linear as the halves repeat. Off-grid entries fall back
  to tiles and are compared with all other entries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import (
    TASK_COLUMN,
    Materialized,
    group_by_task,
    collect_at_most,
    materialize,
    get_task_slots,
)
from tablemill.functions.categorical import literal_array
from tablemill.functions.numeric import all_finite, feature_vector
from tablemill.operators.neighbours.far_field import prune_candidates
from tablemill.operators.neighbours.halves import ScoreGrid
from tablemill.operators.neighbours.index import with_point_key
from tablemill.operators.neighbours.kernels import similarity_sums
from tablemill.primitives.lookup import lookup_join
from tablemill.primitives.moments import MAX_CLASSES

TYPICALITY = "typicality"
BLOCK_ROWS = 1 << 16
_MIN_BLOCK_ROWS = 1 << 12
_TILES_PER_SLOT = 4
_RANKING_DECIMALS = 9


class _WeightedEntries:
    """Labelled rows with finite features, deduplicated into one weighted ``entry`` per point and label."""

    def __init__(self, rows: DataFrame, columns: Sequence[str], label: str):
        valid_df = rows.where(
            all_finite(columns) & F.col(label).isNotNull()
        ).withColumn("_label", F.col(label))
        self._columns, (self._located, point_key) = rows.columns, with_point_key(
            valid_df, columns
        )
        self.axes = point_key[1:]
        self._key = [*point_key, "_label"]
        weighted_df = self._located.groupBy(*self._key).agg(
            F.count("*").alias("weight")
        )
        self.table = materialize(
            weighted_df.withColumn("entry", F.monotonically_increasing_id())
        )
        self.class_sizes = materialize(
            self.table.rows.groupBy("_label").agg(F.sum("weight").alias("class_size"))
        )

    def scored_rows(self, partial_sums: DataFrame) -> DataFrame:
        """Aggregate partial sums into scores and join them to the rows. Entries without sums get null typicality."""
        sums = partial_sums.groupBy("entry").agg(
            F.sum("same").alias("same"), F.sum("other").alias("other")
        )
        total = self.class_sizes.rows.agg(F.sum("class_size")).scalar()
        class_size = F.col("class_size")
        n_duplicates = F.col("weight") - 1
        within_class = F.try_divide(F.col("same") + n_duplicates, class_size - 1)
        between_class = F.try_divide(F.col("other"), total - class_size)
        joined_df = lookup_join(self.table.rows, self.class_sizes, ["_label"]).join(
            sums, "entry"
        )
        scores = joined_df.select(
            *self._key, F.try_divide(within_class, between_class).alias(TYPICALITY)
        )
        return lookup_join(self._located, materialize(scores), self._key).select(
            *self._columns, TYPICALITY
        )


def with_typicality(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    block_rows: int = BLOCK_ROWS,
    score_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the labelled rows that have finite features, with a ``typicality`` column added.

    Typicality is a row's mean similarity ``1 / (1 + d)`` to the other rows of its class, divided by its mean
    similarity to the rows of all other classes. It is null if either set is empty. Passing ``score_range``,
    the minimum and maximum integer expected in the columns, selects the halves strategy.
    """
    weighted = _WeightedEntries(rows, columns, label)
    entries, axes = weighted.table, weighted.axes
    if score_range is None:
        return weighted.scored_rows(
            _sums_by_tiles(entries, entries.count, F.lit(True), axes, block_rows)
        )
    grid = ScoreGrid.spanning(axes, *score_range)
    is_off_grid = ~grid.holds()
    n_off_grid = entries.rows.where(is_off_grid).count()
    partial_sums = grid.similarity_sums(
        entries.rows.where(~is_off_grid), entries.count - n_off_grid, block_rows
    )
    if n_off_grid:
        partial_sums = partial_sums.unionByName(
            _sums_by_tiles(entries, n_off_grid, is_off_grid, axes, block_rows)
        )
    return weighted.scored_rows(partial_sums)


def find_most_typical(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    key: str,
    per_class: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the most typical rows per class in roughly linear time, for any numeric features.

    Equivalent to applying :func:`select_most_typical` to the output of :func:`with_typicality`, but uses
    bounds to prune nearly all entries and computes exact sums only for the remaining candidates.
    """
    weighted = _WeightedEntries(rows, columns, label)
    entries = weighted.table
    label_type = rows.schema[label].dataType.simpleString()
    labels = [
        value
        for value, _ in collect_at_most(
            weighted.class_sizes.rows, MAX_CLASSES, "classes"
        )
    ]
    index = (
        F.array_position(literal_array(labels, label_type), F.col("_label")) - 1
    ).cast("int")
    points = entries.rows.select(
        "entry",
        feature_vector(weighted.axes).alias("point"),
        index.alias("class"),
        "weight",
    )
    pruned = prune_candidates(
        replace(entries, rows=points), len(columns), len(labels), per_class
    ).points

    flags = Materialized(
        pruned.rows.select("entry", F.lit(True).alias("_contends")),
        pruned.count,
        16 * pruned.count,
    )
    flagged_df = lookup_join(entries.rows, flags, ["entry"])
    is_candidate = F.col("_contends").isNotNull()
    sums = _sums_by_tiles(
        replace(entries, rows=flagged_df),
        pruned.count,
        is_candidate,
        weighted.axes,
        block_rows,
    )
    return select_most_typical(
        weighted.scored_rows(sums.join(flags.for_join(), "entry")),
        label,
        key,
        per_class,
    )


def _sums_by_tiles(
    entries: Materialized,
    n_tiled: int,
    is_tiled: Column,
    axes: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Compute partial sums of each entry's similarity to other entries' rows, split by ``same`` and ``other`` label.

    Only pairs that include at least one of the ``n_tiled`` entries matching ``is_tiled`` are covered.
    Those entries are assigned the lowest block IDs.
    """
    target_blocks = math.ceil(
        math.sqrt(2 * _TILES_PER_SLOT * get_task_slots(entries.rows.sparkSession))
    )
    cutoff = max(
        1,
        min(target_blocks, n_tiled // _MIN_BLOCK_ROWS),
        math.ceil(n_tiled / block_rows),
    )
    n_blocks = cutoff + math.ceil((entries.count - n_tiled) / block_rows)

    h = F.xxhash64("_hash", "_label")
    other_block = F.col("partner")
    block = F.when(is_tiled, F.pmod(h, F.lit(cutoff))).otherwise(
        cutoff + F.pmod(h, F.lit(n_blocks - cutoff or 1))
    )
    low_block = F.least(block, other_block)
    high_block = F.greatest(block, other_block)
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_tiled, n_blocks).otherwise(cutoff) - 1
    )
    tiles = entries.rows.withColumn("partner", F.explode(paired_blocks)).select(
        "entry",
        feature_vector(axes).alias("point"),
        F.col("_label").alias("label"),
        "weight",
        F.signum(block - other_block).alias("side"),
        (high_block * (high_block + 1) / 2 + low_block).cast("int").alias(TASK_COLUMN),
    )
    tasks = group_by_task(tiles, n_blocks * (n_blocks + 1) // 2)
    return tasks.applyInArrow(
        similarity_sums, "entry bigint, same double, other double"
    )


def select_most_typical(
    scored_df: DataFrame, label: str, key: str, per_class: int
) -> DataFrame:
    """Select the top rows per class from the output of :func:`with_typicality`, breaking ties by ascending key."""
    rank_window = Window.partitionBy(label).orderBy(
        F.round(TYPICALITY, _RANKING_DECIMALS).desc(), key
    )
    ranked_df = scored_df.dropna(subset=TYPICALITY).withColumn(
        "_place", F.row_number().over(rank_window)
    )
    return ranked_df.where(F.col("_place") <= per_class).drop("_place")
