"""Distributed connected components, using union-find within partitions and path halving across them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import Materialized, materialize, get_task_slots
from tablemill.primitives.lookup import lookup_join

LINKS_SCHEMA = "node bigint, root bigint"

_LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> Materialized:
    """Reduce ``(node, root)`` edges to one edge from each node to the smallest node in its component.

    The smallest node itself has no row. Edges are partitioned by ``node``, so put high-degree nodes in ``root`` to
    avoid skew. The number of iterations is logarithmic in the length of the longest path.
    """
    forest = materialize(edges_df)
    while forest.count:
        n_partitions = max(
            get_task_slots(edges_df.sparkSession),
            math.ceil(forest.count / _LINKS_PER_TASK),
        )
        forest = materialize(
            forest.rows.repartition(n_partitions, "node").mapInArrow(
                _union_find_partition, LINKS_SCHEMA
            )
        )
        parents = materialize(
            forest.rows.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        with_parent_df = lookup_join(forest.rows, parents, ["root"])
        if (
            parents.count == forest.count
            and not with_parent_df.where(F.col("parent").isNotNull()).count()
        ):
            break
        forest = replace(
            forest,
            rows=with_parent_df.select(
                "node", F.coalesce("parent", "root").alias("root")
            ),
        )
    return forest


def with_component(
    df: DataFrame, components: Materialized, output_col: str
) -> DataFrame:
    """Add the component ID of each row's ``node`` as ``output_col``. An isolated node is its own component."""
    return (
        lookup_join(df, components, ["node"])
        .withColumn(output_col, F.coalesce("root", "node"))
        .drop("root")
    )


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each of ``n_nodes`` nodes, using vectorized unions."""
    parent = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = nodes[union_find(len(nodes), *endpoints.reshape(2, -1))]
    yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
