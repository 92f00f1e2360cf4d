"""Prune points that cannot rank among the most typical of their class, without computing all pairwise similarities.

A k-d tree partitions the space, and each cell summarizes the points of one class in one leaf. A cell's moments give the
exact mean and variance of the squared distances from any point to the cell's points, and its bounding box bounds their
range. The third derivative of the similarity ``1 / (1 + sqrt(s))`` is negative everywhere, so among all distributions
with that mean, variance and range, the highest and lowest mean similarity are attained by two-point distributions with
one node at an endpoint of the range (Gauss-Radau quadrature).

Summing over the cells gives lower and upper bounds on a point's typicality. A point is pruned when its upper bound is
below at least ``per_class`` lower bounds in its class. The remaining candidates are evaluated against progressively
finer cells, and the bounds tighten with the cube of the cell size.

The number of cells is capped, so cell bounds alone leave a fixed fraction of the points. Candidates are therefore also
bounded in groups (see ``expansions``), which get tighter as fewer candidates remain. Each iteration uses the cheaper
method, until exact sums cost little more. The bounds always hold, so the final result does not depend on the tree or
the sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import Materialized, checkpoint, materialize, spread
from tablemill.functions.categorical import level_at
from tablemill.functions.hashing import hash_uniform
from tablemill.operators.neighbours.expansions import AnchoredGroups, expansion_size
from tablemill.operators.neighbours.kdtree import KdTree
from tablemill.operators.neighbours.kernels import as_matrix
from tablemill.primitives.sums import MAX_SUMS, sum_over_batches

MAX_CELL_NUMBERS = 1 << 22
INITIAL_LEAVES = 32
_LEAF_GROWTH_FACTOR = 6
# Computing one point-to-cell bound costs about as much as this many pairwise similarities.
PAIRS_PER_BOUND = 8
# Costs, in the same unit, of adding a point to its cell's moments and to one group's expansion.
_PAIRS_PER_CELL_STATS = 128
_PAIRS_PER_EXPANSION = 3
_INITIAL_ANCHORS = 128
_SAMPLE_PER_ANCHOR = 128
_MAX_SAMPLE_VALUES = 1 << 21
_BOUNDS_PER_CHUNK = 1 << 13
# Tolerance for rounding error in the bounds, and for the rounding of typicality during ranking.
_BOUND_MARGIN = 1e-6
_MAX_CANCELLATION = 1e4


class Candidates(NamedTuple):
    """The points remaining after pruning, and the pruning cost measured in point-to-cell bound evaluations."""

    points: Materialized
    n_bounds: int


class _CellStats(NamedTuple):
    """Per-cell class, bounding box and sums of products of ``(1, offset, |offset|^2)`` relative to an anchor."""

    classes: np.ndarray
    anchors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(
        cls,
        cell_ids: np.ndarray,
        values: np.ndarray,
        anchors: np.ndarray,
        n_classes: int,
    ) -> _CellStats:
        """Build from a flat array of each cell's moments, negated minima and maxima, with one cell ID per value."""
        (leaves, classes), width = (
            np.divmod(np.unique(cell_ids), n_classes),
            anchors.shape[1],
        )
        moments, negated_low, high = np.hsplit(
            values.reshape(len(leaves), -1), [-2 * width, -width]
        )
        return cls(
            classes,
            anchors[leaves],
            -negated_low,
            high,
            moments.reshape(len(leaves), width + 2, -1),
        )


def prune_candidates(
    points: Materialized, width: int, n_classes: int, per_class: int
) -> Candidates:
    """Return a superset of the ``per_class`` most typical rows of each class, including ties.

    Expects the columns ``point``, ``class`` (zero-based) and ``weight``.
    """
    max_leaves = min(
        points.count // PAIRS_PER_BOUND, MAX_CELL_NUMBERS // (width + 4) ** 2
    ) // max(n_classes, 1)
    max_anchors = (
        MAX_SUMS // (2 * expansion_size(width) * n_classes) if n_classes > 1 else 0
    )
    remaining = points
    n_leaves = INITIAL_LEAVES
    n_bounds = 0
    sample = None
    n_anchors = _INITIAL_ANCHORS
    groups_per_anchor = 1.0
    while remaining.count > 2 * per_class * n_classes:
        # Costs are measured in pairs per point, so the cost of exact sums is the number of remaining candidates.
        cell_pairs = (
            _PAIRS_PER_CELL_STATS
            + PAIRS_PER_BOUND * n_leaves * n_classes * remaining.count / points.count
        )
        cell_cost = cell_pairs if n_leaves <= max_leaves else math.inf
        group_cost = (
            _PAIRS_PER_EXPANSION * n_anchors * groups_per_anchor
            if n_anchors <= max_anchors
            else math.inf
        )
        if 2 * min(cell_cost, group_cost) > (previous_count := remaining.count):
            break
        if cell_cost < group_cost:
            sample = (
                _sample_points(points, _MAX_SAMPLE_VALUES / width)
                if sample is None
                else sample
            )
            cells = _compute_cell_stats(
                points.rows, *_build_anchor_tree(sample, n_leaves), n_classes
            )
            bounds = _compute_cell_bounds(remaining.rows, cells)
            n_bounds += remaining.count * len(cells.classes)
            n_leaves = max(
                2 * n_leaves, min(n_leaves * _LEAF_GROWTH_FACTOR, max_leaves)
            )
        else:
            candidate_sample = _sample_points(
                remaining,
                min(_SAMPLE_PER_ANCHOR * n_anchors, _MAX_SAMPLE_VALUES / width),
            )
            bounds, n_groups = _compute_group_bounds(
                remaining.rows,
                points.rows,
                *_build_anchor_tree(candidate_sample, n_anchors),
            )
            groups_per_anchor = max(1.0, n_groups / n_anchors)
            n_bounds += (
                _PAIRS_PER_EXPANSION * n_groups * points.count // PAIRS_PER_BOUND
            )
        remaining = materialize(
            _filter_by_bounds(remaining.rows, bounds, n_classes, per_class)
        )
        if group_cost <= cell_cost and 2 * remaining.count > previous_count:
            n_anchors *= 2
    return Candidates(remaining, n_bounds)


def _sample_points(points: Materialized, size: float) -> np.ndarray:
    sample_df = points.rows.where(
        hash_uniform(["point", "class"], "cells") < size / points.count
    )
    return as_matrix(sample_df.select("point").toArrow()["point"])


def _compute_cell_bounds(left: DataFrame, cells: _CellStats) -> Column:
    cells_bc = left.sparkSession.sparkContext.broadcast(tuple(cells))

    @F.arrow_udf("low double, high double")
    def compute_bounds(batch: pa.Array, classes: pa.Array) -> pa.Array:
        return _compute_typicality_bounds(
            _CellStats(*cells_bc.value), as_matrix(batch).T, np.asarray(classes)
        )

    return compute_bounds("point", "class")


def _compute_group_bounds(
    left: DataFrame, points: DataFrame, tree: KdTree, anchors: np.ndarray
) -> tuple[Column, int]:
    """Return typicality bounds for the remaining candidates, grouped by class and leaf, and the number of groups."""
    sc = left.sparkSession.sparkContext
    layout_bc = sc.broadcast((tuple(tree), anchors))

    @F.arrow_udf("group bigint, squared double")
    def assign_batch(batch: pa.Array, classes: pa.Array) -> pa.Array:
        assignments = _assign_groups(
            *layout_bc.value, as_matrix(batch), np.asarray(classes)
        )
        return pa.StructArray.from_arrays(assignments, ["group", "squared"])

    members_df = left.select(assign_batch("point", "class").alias("member")).select(
        "member.*"
    )
    group_stats = sorted(
        members_df.groupBy("group").agg(F.max("squared"), F.avg("squared")).collect()
    )
    group_ids, max_sq_dist, mean_sq_dist = map(np.array, zip(*group_stats))
    group_classes, leaves = np.divmod(group_ids, len(anchors))
    extents = anchors[leaves], max_sq_dist, mean_sq_dist
    by_class = {
        label: tuple(
            AnchoredGroups.around(*(part[group_classes == label] for part in extents))
        )
        for label in np.unique(group_classes)
    }
    groups_bc = sc.broadcast(by_class)

    def compute_expansions(batch: pa.RecordBatch) -> np.ndarray:
        rows = as_matrix(batch["point"]).T
        classes = np.asarray(batch["class"])
        weights = np.asarray(batch["weight"])
        class_expansions = [
            [
                AnchoredGroups(*fields).expand(rows[mask], weights[mask])
                for mask in (classes == label, classes != label)
            ]
            for label, fields in groups_bc.value.items()
        ]
        return np.concatenate(class_expansions, axis=1)

    shape = 2, len(group_ids), expansion_size(anchors.shape[1])
    expansions = sum_over_batches(
        spread(points.select("point", "class", "weight")), compute_expansions, shape
    )
    expansions_bc = sc.broadcast((group_ids, expansions))
    class_weights = dict(points.groupBy("class").sum("weight").collect())
    total_weight = sum(class_weights.values())
    n_leaves = len(anchors)

    @F.arrow_udf("low double, high double")
    def compute_bounds(batch: pa.Array, classes: pa.Array) -> pa.Array:
        queries, (sorted_ids, sums), bounds = (
            as_matrix(batch),
            expansions_bc.value,
            np.empty((2, len(batch))),
        )
        query_groups, _ = _assign_groups(*layout_bc.value, queries, np.asarray(classes))
        for group_id in np.unique(query_groups):
            label = group_id // n_leaves
            is_member = query_groups == group_id
            class_start, group_index = np.searchsorted(
                sorted_ids, [label * n_leaves, group_id]
            )
            bounds[:, is_member] = AnchoredGroups(*groups_bc.value[label]).bracket(
                group_index - class_start,
                sums[:, group_index],
                np.array([class_weights[label], total_weight - class_weights[label]]),
                queries.T[is_member],
            )
        return pa.StructArray.from_arrays(list(bounds), ["low", "high"])

    return compute_bounds("point", "class"), len(group_ids)


def _assign_groups(
    tree: tuple, anchors: np.ndarray, points: np.ndarray, classes: np.ndarray
) -> list[np.ndarray]:
    """Return each point's group ID (ordered by class, then leaf) and its squared distance to the anchor."""
    kd_tree = KdTree(*tree)
    leaves = (np.cumsum(kd_tree.left < 0) - 1)[kd_tree.leaf_of(points)]
    with np.errstate(all="ignore"):
        return [
            classes.astype(np.int64) * len(anchors) + leaves,
            np.square(points.T - anchors[leaves]).sum(axis=1),
        ]


def _filter_by_bounds(
    points: DataFrame, bounds: Column, n_classes: int, per_class: int
) -> DataFrame:
    bounded_df = checkpoint(spread(points).withColumn("bounds", bounds))
    rank = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("low")))
    ranked_df = bounded_df.select("class", "bounds.low").withColumn("place", rank)
    thresholds = dict(
        ranked_df.where(F.col("place") == per_class).select("class", "low").collect()
    )
    threshold = level_at(
        F.col("class"),
        [thresholds.get(label, 0.0) for label in range(n_classes)],
        "double",
    )
    return bounded_df.where(
        F.col("bounds.high") + _BOUND_MARGIN >= threshold * (1 - _BOUND_MARGIN)
    ).drop("bounds")


def _build_anchor_tree(sample: np.ndarray, n_leaves: int) -> tuple[KdTree, np.ndarray]:
    """Build a k-d tree and return it with its leaf centroids.

    Always splitting the leaf with the largest sum of squared deviations isolates outliers in their own cells.
    """
    leaves, splits, heap = {}, [], []

    def add_leaf(points: np.ndarray) -> None:
        scatter = points.shape[1] * np.nan_to_num(points.var(axis=1))
        heapq.heappush(heap, (-scatter.sum(), len(splits), scatter.argmax()))
        leaves[len(splits)] = points
        splits.append((-1, np.nan, -1))

    with np.errstate(all="ignore"):
        add_leaf(sample)
        while heap and len(leaves) < n_leaves:
            _, node, axis = heapq.heappop(heap)
            is_above = leaves[node][axis] > (split_value := leaves[node][axis].mean())
            if is_above.any() and not is_above.all():
                splits[node], points = (axis, split_value, len(splits)), leaves.pop(
                    node
                )
                add_leaf(points[:, ~is_above])
                add_leaf(points[:, is_above])
        return KdTree(*map(np.array, zip(*splits))), np.array(
            [points.mean(axis=1) for points in leaves.values()]
        )


def _compute_cell_stats(
    points: DataFrame, tree: KdTree, anchors: np.ndarray, n_classes: int
) -> _CellStats:
    """Aggregate all points into statistics for each non-empty cell, at most ``MAX_CELL_NUMBERS`` values in total."""
    width = anchors.shape[1]
    layout_bc = points.sparkSession.sparkContext.broadcast((tuple(tree), anchors))
    partials_df = points.select("point", "class", "weight").mapInArrow(
        partial(_compute_partial_cell_stats, layout_bc, n_classes),
        "cell bigint, place bigint, part double",
    )
    merge_expr = (
        F.when(F.col("place") < (width + 2) ** 2, F.sum("part"))
        .otherwise(F.max("part"))
        .alias("whole")
    )
    table = (
        partials_df.groupBy("cell", "place")
        .agg(merge_expr)
        .toArrow()
        .sort_by([("cell", "ascending"), ("place", "ascending")])
    )
    return _CellStats.of(
        table["cell"].to_numpy(), table["whole"].to_numpy(), anchors, n_classes
    )


def _compute_partial_cell_stats(
    shared: Broadcast, n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = KdTree(*shared.value[0])
    anchors = shared.value[1]
    node_to_leaf, (n_leaves, width) = np.cumsum(tree.left < 0) - 1, anchors.shape
    moments = np.zeros((n_leaves * n_classes, width + 2, width + 2))
    extents = np.full((len(moments), 2 * width), -np.inf)
    for batch in filter(len, batches):
        points = as_matrix(batch["point"])
        leaves = node_to_leaf[tree.leaf_of(points)]
        cell_ids = leaves * n_classes + np.asarray(batch["class"])
        offsets = points - anchors[leaves].T
        terms = np.vstack(
            [np.ones(len(cell_ids)), offsets, np.square(offsets).sum(axis=0)]
        )
        weighted_terms = terms * np.asarray(batch["weight"])
        for row, column in np.ndindex(moments.shape[1:]):
            moments[:, row, column] += np.bincount(
                cell_ids, weighted_terms[row] * terms[column], len(moments)
            )
        np.maximum.at(extents, cell_ids, np.vstack([-points, points]).T)
    nonempty_cells = np.flatnonzero(moments[:, 0, 0])
    partial_stats = np.hstack([moments.reshape(len(moments), -1), extents])[
        nonempty_cells
    ]
    rows, columns = (indices.ravel() for indices in np.indices(partial_stats.shape))
    yield pa.record_batch(
        {"cell": nonempty_cells[rows], "place": columns, "part": partial_stats.ravel()}
    )


def _compute_typicality_bounds(
    cells: _CellStats, points: np.ndarray, classes: np.ndarray
) -> pa.Array:
    """Return lower and upper bounds on each point's typicality. Both are 0 where typicality is undefined."""
    weights = cells.moments[:, 0, 0]
    chunk_size = max(1, _BOUNDS_PER_CHUNK // len(cells.classes))
    bounds = []
    with np.errstate(all="ignore"):
        term_means = cells.moments[:, :, :1] / weights[:, None, None]
        covariance = cells.moments / weights[:, None, None] - term_means * term_means.mT
        for start in range(0, len(points), chunk_size):
            is_same_class = (
                cells.classes[:, None] == classes[start : start + chunk_size]
            )
            similarity_bounds = _compute_similarity_bounds(
                cells, term_means, covariance, points[start : start + chunk_size]
            )
            # Exclude self-similarity: each point contributes exactly 1 to a cell of its own class.
            within = (weights @ (similarity_bounds * is_same_class) - 1) / (
                weights @ is_same_class - 1
            )
            between = (
                weights
                @ (similarity_bounds * ~is_same_class)
                / (weights @ ~is_same_class)
            )
            is_defined = (weights @ is_same_class > 1) & (between[1] > 0)
            bounds.append(np.where(is_defined, within / between[::-1], 0.0))
    return pa.StructArray.from_arrays(list(np.hstack(bounds)), ["low", "high"])


def _compute_similarity_bounds(
    cells: _CellStats,
    term_means: np.ndarray,
    covariance: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    """Return lower and upper bounds, per cell and point, on the point's mean similarity to the cell's points."""

    def similarity(sq_dist: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.sqrt(sq_dist))

    def squared_norm(vectors: np.ndarray) -> np.ndarray:
        return np.einsum("...i,...i", vectors, vectors)

    below = cells.low[:, None] - points
    above = points - cells.high[:, None]
    offsets = points - cells.anchors[:, None]
    min_sq_dist = squared_norm(np.maximum(below, above).clip(0))
    max_sq_dist = squared_norm(np.minimum(below, above))
    coeffs = np.dstack([squared_norm(offsets), -2 * offsets, np.ones_like(min_sq_dist)])
    mean = (coeffs @ term_means)[..., 0].clip(min_sq_dist, max_sq_dist)
    variance = np.einsum("...i,...i", coeffs @ covariance, coeffs).clip(
        0, (mean - min_sq_dist) * (max_sq_dist - mean)
    )
    is_precise = (
        coeffs[..., 0] + max_sq_dist < _MAX_CANCELLATION * mean
    ) & np.isfinite(variance)

    def gauss_radau_bound(endpoint: np.ndarray) -> np.ndarray:
        endpoint_weight = np.nan_to_num(
            variance / (variance + np.square(mean - endpoint))
        )
        free_node = (mean + np.nan_to_num(variance / (mean - endpoint))).clip(
            min_sq_dist, max_sq_dist
        )
        return np.where(
            is_precise,
            endpoint_weight * similarity(endpoint)
            + (1 - endpoint_weight) * similarity(free_node),
            similarity(endpoint),
        )

    return np.array([gauss_radau_bound(max_sq_dist), gauss_radau_bound(min_sq_dist)])
