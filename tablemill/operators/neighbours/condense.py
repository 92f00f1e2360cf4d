"""Condensed nearest neighbour: reduce a training set to prototypes that still classify every training point correctly.

Hart's (1968) algorithm is sequential, adding one misclassified point at a time. Here, each iteration joins all points
to their nearest prototype, which assigns them to its Voronoi cell. Cells are hash-partitioned into tasks of bounded
size, and each task runs Hart's algorithm until its own points are classified correctly. A new prototype can cause
misclassifications in another task, so iterations repeat until the join finds none. The same algorithm is used for
every input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import TASK_COLUMN, Materialized, group_by_task, materialize
from tablemill.functions.numeric import all_finite, feature_vector
from tablemill.operators.neighbours.index import BLOCK_ROWS, NeighbourIndex
from tablemill.operators.neighbours.kdtree import reduced_distance
from tablemill.operators.neighbours.kernels import Rule, as_matrix
from tablemill.primitives.lookup import lookup_join

TASK_POINTS = 1 << 14
# Per-iteration limit on a cell's points, applied separately to correctly classified and misclassified ones. The rest
# are deferred until new prototypes split the cell, so a cell holding most of the table doesn't cause task skew.
CELL_POINTS = 1 << 9

_STORED_COLUMNS = ["point", "id", "label", "weight"]


def condense(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    key: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each distinct point with its smallest key, most frequent label, ``n_rows`` and ``stored`` flag.

    ``stored`` marks the prototypes. Every point has the same label as its nearest prototype by Euclidean distance,
    with ties broken by the smaller key.
    """
    valid_df = rows.where(all_finite(columns) & F.col(label).isNotNull())
    per_label = valid_df.groupBy(*columns, label).agg(
        F.count("*").alias("_n"), F.min(key).alias("_id")
    )
    per_point = per_label.groupBy(feature_vector(columns).alias("point")).agg(
        F.min("_id").alias("id"),
        F.min_by(label, F.struct(-F.col("_n"), label)).alias("label"),
        F.sum("_n").alias("n_rows"),
    )
    points = materialize(per_point)
    prototypes = _build_consistent_subset(
        points, [f"axis_{axis}" for axis in range(len(columns))], block_rows
    )
    prototype_ids = materialize(prototypes.select("id", F.lit(True).alias("stored")))
    flagged_df = lookup_join(points.rows, prototype_ids, ["id"]).fillna(False, "stored")
    coordinates = [
        F.col("point")[axis].alias(name) for axis, name in enumerate(columns)
    ]
    return flagged_df.select(
        F.col("id").alias(key),
        *coordinates,
        F.col("label").alias(label),
        "n_rows",
        "stored",
    )


def _build_consistent_subset(
    points: Materialized, axes: Sequence[str], block_rows: int
) -> DataFrame:
    points_df = points.rows.withColumn("weight", F.lit(1).cast("bigint")).select(
        _STORED_COLUMNS
    )
    row_number = F.row_number().over(
        Window.partitionBy("nearest_id", "is_wrong").orderBy("id")
    )
    prototypes = materialize(points_df.orderBy("id").limit(1))
    prev_count = 0
    while prototypes.count > prev_count:
        n_tasks = math.ceil(
            min(points.count, 2 * CELL_POINTS * prototypes.count) / TASK_POINTS
        )
        ranked_df = _assign_nearest_prototype(
            points_df, axes, prototypes, block_rows
        ).withColumn("turn", row_number)
        task_id = F.pmod(F.xxhash64("nearest_id"), F.lit(n_tasks)).cast("int")
        capped_df = ranked_df.where(F.col("turn") <= CELL_POINTS).withColumn(
            TASK_COLUMN, task_id
        )
        updated_df = prototypes.rows.unionByName(
            group_by_task(capped_df, n_tasks).applyInArrow(
                _select_new_prototypes, points_df.schema
            )
        )
        prototypes, prev_count = (
            materialize(updated_df.hint("rebalance")),
            prototypes.count,
        )
    return prototypes.rows


def _assign_nearest_prototype(
    points: DataFrame, axes: Sequence[str], prototypes: Materialized, block_rows: int
) -> DataFrame:
    """Add the nearest prototype's id (``nearest_id``), its squared distance (``reach``) and an ``is_wrong`` flag."""
    query_df = points.withColumns(
        {name: F.col("point")[axis] for axis, name in enumerate(axes)}
    )
    index = NeighbourIndex(prototypes, Rule(k=1), block_rows)
    result_df = index.search(
        query_df, axes, lambda neighbours: {"nearest": F.get(neighbours, 0)}
    )
    nearest = F.col("nearest")
    is_misclassified = (
        (nearest["label"] != F.col("label")) & (nearest["rank"] > 0)
    ).alias("is_wrong")
    return result_df.select(
        *points.columns,
        nearest["id"].alias("nearest_id"),
        nearest["rank"].alias("reach"),
        is_misclassified,
    )


def _select_new_prototypes(cells: pa.Table) -> pa.Table:
    """Cycle through a task's points in id order, selecting misclassified points as prototypes until none remain."""
    cells = cells.sort_by("id")
    points = as_matrix(cells["point"])
    labels = np.asarray(cells["label"].combine_chunks().dictionary_encode().indices)
    min_distances = cells["reach"].to_numpy().copy()
    is_misclassified = cells["is_wrong"].to_numpy().copy()
    ids, nearest_ids = np.unique(
        np.concatenate([cells["id"], cells["nearest_id"]]), return_inverse=True
    )[1].reshape(2, -1)
    is_selected, idx = np.zeros(len(cells), bool), 0
    while (misclassified := np.flatnonzero(is_misclassified)).size:
        idx = misclassified[np.searchsorted(misclassified, idx) % misclassified.size]
        distances = reduced_distance("euclidean", points[:, [idx]], points)
        reassigned = np.flatnonzero(
            (distances < min_distances)
            | (distances == min_distances) & (ids[idx] < nearest_ids)
        )
        min_distances[reassigned], nearest_ids[reassigned] = (
            distances[reassigned],
            ids[idx],
        )
        is_misclassified[reassigned] = (labels[reassigned] != labels[idx]) & (
            distances[reassigned] > 0
        )
        is_selected[idx] = True
    return cells.select(_STORED_COLUMNS).filter(is_selected)
