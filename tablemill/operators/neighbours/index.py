"""An exact k-nearest-neighbour join that avoids comparing all pairs.

If the stored rows fit in one block, they are broadcast and searched map-side. Otherwise they are partitioned into
spatial blocks, and each distinct query point is routed to the relevant blocks in a few passes. Both sides are
deduplicated first, so heavily repeated points don't cause task skew.

Both strategies return the same rows. Approximate results depend on the spatial partitioning, so approximate search uses
a fixed block size. With a single block, broadcasting it and shuffling the queries to it are equivalent.

Categorical values have no ordering to partition on, so exact Hamming search joins on packed codes instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tablemill.errors import ConfigError
from tablemill.execution import Materialized, materialize, spread
from tablemill.functions.numeric import all_finite, feature_vector, finite
from tablemill.operators.neighbours.blocks import MAX_CELLS, cut_into_blocks
from tablemill.operators.neighbours.hamming import HammingSearch
from tablemill.operators.neighbours.kdtree import DISTANCE_TERMS
from tablemill.operators.neighbours.kernels import (
    Block,
    Rule,
    as_matrix,
    find_nearest_neighbours,
)
from tablemill.operators.neighbours.passes import NEIGHBOURS, BlockSearch
from tablemill.primitives.lookup import lookup_join
from tablemill.sources.catalog import validate_choice

BLOCK_ROWS = 1 << 17
APPROXIMATE_BLOCK_ROWS = 1 << 17
_MAX_BLOCK_GROWTH = 32

NeighbourAggregator = Callable[[Column], Mapping[str, Column]]


def with_point_key(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add join key columns (``_hash``, then the coordinates as doubles) and return the DataFrame and their names.

    Spark sorts cheaply on a leading long, whereas an array of doubles is rebuilt for every comparison.
    The columns come from a generator rather than a projection, because Catalyst would otherwise infer a constraint
    for every combination of original and aliased names in the hash, doubling the planning time with each column.
    """
    coordinates = [finite(name) for name in columns]
    join_keys = ["_hash", *(f"_x{axis}" for axis in range(len(columns)))]
    return (
        rows.select(
            "*",
            F.inline(F.array(F.struct(F.xxhash64(*coordinates), *coordinates))).alias(
                *join_keys
            ),
        ),
        join_keys,
    )


def build_stored_rows(
    train: DataFrame,
    columns: Sequence[str],
    key: str | None,
    rule: Rule,
    label: str | None = None,
) -> Materialized:
    """Return the complete training rows that are eligible as neighbours, as ``point, id, [label,] weight``.

    Among rows at the same point, only the k smallest keys can win a tie-break, and Spark drops the rest before
    the shuffle. With ``rule.share_ties``, duplicates are counted per label instead, and no key is required.
    """
    validate_choice(rule.metric, DISTANCE_TERMS, "metric")
    id_column = label if rule.share_ties else key
    if rule.k < 1 or id_column is None:
        raise ConfigError(
            "a search needs k of at least 1, and a key, or a label if ties are shared"
        )
    valid_df = train.where(all_finite(columns))
    if rule.share_ties:
        eligible_df = valid_df.groupBy(*columns, label).agg(
            F.count("*").alias("_weight")
        )
    else:
        row_number = F.row_number().over(
            Window.partitionBy(F.xxhash64(*columns), *columns).orderBy(key)
        )
        eligible_df = valid_df.withColumns(
            {"_turn": row_number, "_weight": F.lit(1)}
        ).where(F.col("_turn") <= rule.k)
    return materialize(
        eligible_df.select(
            feature_vector(columns).alias("point"),
            F.col(id_column).alias("id"),
            *([F.col(label).alias("label")] if label else []),
            F.col("_weight").cast("bigint").alias("weight"),
        )
    )


class NeighbourIndex:
    """A search index over the output of :func:`build_stored_rows`. Blocks are built on the first search and reused."""

    def __init__(self, stored: Materialized, rule: Rule, block_rows: int = BLOCK_ROWS):
        self.stored, self.rule = stored, rule
        # The cell map is broadcast, so its size is capped. At billions of rows, exact search uses larger blocks instead.
        scaled_block_rows = min(
            max(block_rows, stored.count // MAX_CELLS), _MAX_BLOCK_GROWTH * block_rows
        )
        self.block_rows = APPROXIMATE_BLOCK_ROWS if rule.slack else scaled_block_rows
        self.spark = stored.rows.sparkSession
        passthrough_fields = [
            StructField(f.name, f.dataType)
            for f in stored.rows.schema
            if f.name != "point"
        ]
        fields = [
            StructField("rank", DoubleType()),
            *passthrough_fields,
            StructField("distance", DoubleType()),
        ]
        self.result_type = ArrayType(StructType(fields))

    def search(
        self, rows: DataFrame, columns: Sequence[str], aggregator: NeighbourAggregator
    ) -> DataFrame:
        """Find each row's neighbours and add the columns that ``aggregator`` derives from them.

        ``aggregator`` receives an array of ``rank, id, [label,] weight, distance`` structs, nearest first. The array
        is null if any of the row's features is missing or the index is empty.
        """
        if not self.stored.count:
            return rows.withColumns(aggregator(F.lit(None).cast(self.result_type)))
        output_columns = aggregator(F.col(NEIGHBOURS))
        use_hamming_join = not self.rule.slack and self.rule.metric == "hamming"
        can_broadcast = (
            self.stored.count <= self.block_rows and self.stored.fits_broadcast
        )
        if can_broadcast and not use_hamming_join and not self._has_few_places:
            return (
                self._search_in_place(rows, feature_vector(columns))
                .withColumns(output_columns)
                .drop(NEIGHBOURS)
            )

        keyed_df, join_keys = with_point_key(rows, columns)
        _, *coordinates = join_keys
        distinct_df = (
            keyed_df.where(all_finite(coordinates)).select(*join_keys).distinct()
        )
        points = distinct_df.select("_hash", feature_vector(coordinates).alias("point"))
        if use_hamming_join:
            neighbours_df = HammingSearch(
                self.stored.rows, self.rule, len(columns), self.block_rows
            ).run(points)
        else:
            neighbours_df = (
                self._search_in_place(points, F.col("point"))
                if can_broadcast
                else self._block_search.run(points)
            )
        output_struct = F.struct(
            [value.alias(name) for name, value in output_columns.items()]
        ).alias("_answer")
        axes = [
            F.col("point")[axis].alias(name) for axis, name in enumerate(coordinates)
        ]
        joined_df = lookup_join(
            keyed_df,
            materialize(neighbours_df.select("_hash", *axes, output_struct)),
            join_keys,
        )
        return joined_df.select(
            *[name for name in rows.columns if name not in output_columns], "_answer.*"
        )

    @cached_property
    def _small_store(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.stored.rows.toArrow())

    @cached_property
    def _has_few_places(self) -> bool:
        """Whether the points lie on a low-cardinality grid, where queries repeat and are worth deduplicating."""
        axes = as_matrix(self._small_store.value["point"])
        return math.prod(len(np.unique(axis)) for axis in axes) <= 4 * self.stored.count

    def _search_in_place(self, rows: DataFrame, point: Column) -> DataFrame:
        """Search a broadcast copy of the stored rows in each task, so queries needn't be shuffled to blocks."""
        stored_bc = self._small_store
        rule = self.rule
        arrow_type = to_arrow_type(self.result_type)

        @F.arrow_udf(self.result_type)
        def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            block = Block(stored_bc.value, rule)
            for points in batches:
                yield find_nearest_neighbours(block, points, arrow_type)

        # Mark the UDF as nondeterministic so that Catalyst doesn't duplicate it in filters on its result.
        return spread(rows).withColumn(
            NEIGHBOURS, search_batches.asNondeterministic()(point)
        )

    @cached_property
    def _block_search(self) -> BlockSearch:
        blocks = cut_into_blocks(self.stored, self.block_rows, self.rule.k)
        return BlockSearch(
            blocks, self.rule, self.result_type, max_queries_per_task=self.block_rows
        )


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    key: str,
    rule: Rule,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per complete query and neighbour, with the key and ``neighbour_rank, neighbour_id, distance``."""
    index = NeighbourIndex(
        build_stored_rows(train, columns, key, rule), rule, block_rows
    )
    neighbours_df = index.search(
        queries.select(key, *columns),
        columns,
        lambda neighbours: {"_found": neighbours},
    )
    pairs_df = neighbours_df.select(
        key, F.posexplode("_found").alias("place", "neighbour")
    )
    return pairs_df.select(
        key,
        (F.col("place") + 1).alias("neighbour_rank"),
        F.col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
    )
