"""Tests comparing the bound-pruned typicality search with a brute-force pairwise reference."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.execution import materialize
from tablemill.operators.neighbours import far_field
from tablemill.operators.neighbours.expansions import AnchoredGroups
from tablemill.operators.neighbours.typicality import find_most_typical
from tests.support import assert_rows
from tests.test_neighbours import (
    FEATURE_COLUMNS,
    POINT_SCHEMA,
    pairwise_distances,
    to_keyed_rows,
    make_skewed_points,
)


def reference_typicality(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    similarity = 1 / (1 + np.sqrt(pairwise_distances(points, points)))
    same_class = labels[:, None] == labels
    with np.errstate(invalid="ignore"):
        within_class_mean = similarity.sum(
            axis=1, where=same_class & ~np.eye(len(points), dtype=bool)
        ) / (same_class.sum(axis=1) - 1)
    return within_class_mean / similarity.mean(axis=1, where=~same_class)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    width=st.integers(1, 8),
    n_leaves=st.sampled_from([1, 6, 60]),
    scale=st.sampled_from([1e-6, 0.3, 5.0, 1e4]),
    offset=st.sampled_from([0.0, 1e8]),
    decimals=st.sampled_from([0, 9]),
)
def test_cell_bounds_contain_exact_typicality(
    seed, width, n_leaves, scale, offset, decimals
):
    rng = np.random.default_rng(seed)
    points = np.round(rng.standard_t(1.5, (200, width)), decimals) * scale + offset
    classes = np.arange(200) % 3
    tree, anchors = far_field._build_anchor_tree(points[::2].T, n_leaves)
    batch = pa.record_batch(
        {"point": points.tolist(), "class": classes, "weight": np.ones(200, int)}
    )
    (partial_stats,) = far_field._compute_partial_cell_stats(
        SimpleNamespace(value=(tree, anchors)), 3, [batch]
    )
    cell_stats = far_field._CellStats.of(
        partial_stats["cell"].to_numpy(), partial_stats["part"].to_numpy(), anchors, 3
    )
    lower, upper = map(
        np.asarray,
        far_field._compute_typicality_bounds(cell_stats, points, classes).flatten(),
    )
    exact = reference_typicality(points, classes)
    assert (lower <= exact * (1 + 3e-7)).all() and (exact <= upper * (1 + 3e-7)).all()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    width=st.integers(1, 8),
    n_leaves=st.sampled_from([1, 6, 60, 200]),
    scale=st.sampled_from([1e-40, 1e-6, 0.02, 0.3, 5.0, 1e4, 1e13, 1e70]),
    offset=st.sampled_from([0.0, 1e8]),
    stray=st.sampled_from([0.0, 1e6, 1e200]),
    decimals=st.sampled_from([0, 9]),
)
def test_group_bounds_contain_exact_typicality(
    seed, width, n_leaves, scale, offset, stray, decimals
):
    rng = np.random.default_rng(seed)
    points = np.round(rng.standard_t(1.5, (200, width)), decimals) * scale + offset
    in_class = np.arange(200) % 2 == 0
    points[:10] += stray
    class_points = points[in_class]
    weights = rng.integers(1, 3, 200)
    tree, anchors = far_field._build_anchor_tree(class_points.T, n_leaves)
    leaf_ids, sq_distances = far_field._assign_groups(
        tree, anchors, class_points.T, np.zeros(100, int)
    )
    leaf_masks = leaf_ids == np.arange(len(anchors))[:, None]
    groups = AnchoredGroups.around(
        anchors,
        *np.array(
            [
                (sq_distances[mask].max(), sq_distances[mask].mean())
                for mask in leaf_masks
            ]
        ).T,
    )
    sums = np.array(
        [
            groups.expand(points[class_mask], weights[class_mask])
            for class_mask in (in_class, ~in_class)
        ]
    )
    with np.errstate(all="ignore"):
        exact = reference_typicality(
            points.repeat(weights, axis=0), in_class.repeat(weights)
        )[weights.cumsum() - 1][in_class]
    for leaf, mask in enumerate(leaf_masks):
        lower, upper = groups.bracket(
            leaf,
            sums[:, leaf],
            np.array([weights @ in_class, weights @ ~in_class]),
            class_points[mask],
        )
        assert (lower <= exact[mask]).all() and (exact[mask] <= upper).all()


@pytest.mark.parametrize("lumpy, block_rows", [(False, 1 << 16), (True, 500)])
def test_most_typical_rows_match_brute_force(frame, lumpy, block_rows):
    rng = np.random.default_rng(71)
    points = make_skewed_points(rng, 3000) if lumpy else rng.normal(size=(3000, 3))
    labels = np.array(["x", "y", "z"], dtype=object)[
        np.digitize(points[:, 0] + rng.normal(size=3000), [-1, 1])
    ]
    labels[0] = "alone"
    exact = reference_typicality(points, labels)
    df = frame(f"{POINT_SCHEMA}, label string", to_keyed_rows(points, labels))
    ranked_keys = np.argsort(-exact.round(9), kind="stable")
    expected_keys = [
        key for label in "xyz" for key in ranked_keys[labels[ranked_keys] == label][:7]
    ]
    result_df = find_most_typical(df, FEATURE_COLUMNS, "label", "key", 7, block_rows)
    assert_rows(
        result_df.select("key", "typicality"), zip(expected_keys, exact[expected_keys])
    )


def test_single_class_has_no_typical_rows(frame):
    df = frame(
        f"{POINT_SCHEMA}, label int",
        to_keyed_rows(np.random.default_rng(72).normal(size=(400, 3)), [1] * 400),
    )
    assert find_most_typical(df, FEATURE_COLUMNS, "label", "key", 3).isEmpty()


def test_search_cost_scales_subquadratically(spark):
    def estimate_cost(n_rows: int) -> int:
        point_col = F.array(
            F.randn(1) + F.col("id") % 2, F.randn(100), F.randn(200), F.randn(300)
        ).alias("point")
        points_df = spark.range(0, n_rows, 1, 4).select(
            point_col, F.expr("int(id % 2) AS class"), F.lit(1).alias("weight")
        )
        candidates, n_bounds = far_field.prune_candidates(
            materialize(points_df), 4, 2, 5
        )
        return far_field.PAIRS_PER_BOUND * n_bounds + candidates.count * n_rows

    small_cost = estimate_cost(5000)
    large_cost = estimate_cost(50_000)
    assert large_cost < 10**1.5 * small_cost and large_cost < 50_000**2 / 5


def test_pruning_remains_effective_at_cell_resolution_limit(spark, monkeypatch):
    monkeypatch.setattr(far_field, "MAX_CELL_NUMBERS", 1 << 12)
    point_col = F.array(
        [F.randn(100 * axis) / 10 + F.col("id") % 2 / 20 for axis in range(4)]
    ).alias("point")
    points_df = spark.range(0, 40_000, 1, 4).select(
        point_col, F.expr("int(id % 2) AS class"), F.lit(1).alias("weight")
    )
    assert (
        10
        <= far_field.prune_candidates(materialize(points_df), 4, 2, 5).points.count
        < 2000
    )
