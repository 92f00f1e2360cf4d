"""Compare neighbour search, typicality and condensing with brute-force reference implementations."""

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.errors import ConfigError
from tablemill.execution import checkpoint
from tablemill.models.base import Roles
from tablemill.models.neighbours import (
    CondensedClassifier,
    HammingClassifier,
    KnnClassifier,
)
from tablemill.operators.neighbours import halves, index, typicality
from tablemill.operators.neighbours.condense import condense
from tablemill.operators.neighbours.index import knn_join
from tablemill.operators.neighbours.kernels import Block, Rule, sums_by_halves
from tablemill.queries.shared_sql import TRAINING_FILTER, expand_template
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Snapshots
from tests.support import assert_rows, to_sorted_rows, select

FEATURE_COLUMNS = ["a", "b", "c"]
POINT_SCHEMA = "key bigint, a double, b double, c double"


def pairwise_distances(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Return the reduced distance from each query to each point (squared for the Euclidean metric)."""
    axis_distance = {
        "euclidean": np.square,
        "manhattan": np.abs,
        "hamming": lambda diffs: diffs != 0,
    }[metric]
    return sum(
        axis_distance(queries[:, None, axis] - points[None, :, axis]) * 1.0
        for axis in range(points.shape[1])
    )


def make_skewed_points(rng: np.random.Generator, size: int) -> np.ndarray:
    """Generate points with a few outliers and about a third identical, rounded to create many distance ties."""
    points = np.round(rng.normal(size=(size, 3)) * [1, 3, 0.3], 1)
    points[rng.random(size) < 1 / 3] = [0.5, -0.0, 0.1]
    points[:5] *= 1000
    return points


def to_keyed_rows(points: np.ndarray, *extra_columns) -> list[tuple]:
    return [
        (key, *point, *rest)
        for key, (point, *rest) in enumerate(zip(points.tolist(), *extra_columns))
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    size=st.sampled_from([1, 4, 300, 2000]),
    width=st.integers(1, 9),
    k=st.sampled_from([1, 5, 300]),
    metric=st.sampled_from(["euclidean", "manhattan", "hamming"]),
    levels=st.sampled_from([1, 3, 1000]),
    scale=st.sampled_from([1e-30, 0.1, 1.0, 1e15, 1e200]),
    offset=st.sampled_from([0.0, 1e9]),
)
def test_single_block_search_matches_brute_force(
    seed, size, width, k, metric, levels, scale, offset
):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, levels, (size, width)) * scale + offset
    queries = rng.integers(-1, 2 * levels, (40, width)) * scale + offset
    table = pa.table(
        {
            "point": points.tolist(),
            "id": np.arange(size),
            "weight": np.ones(size, dtype=int),
        }
    )
    neighbours, _ = Block(table.take(rng.permutation(size)), Rule(k, metric)).nearest(
        queries.T.copy()
    )
    with np.errstate(over="ignore"):
        expected = np.argsort(
            pairwise_distances(queries, points, metric), axis=1, kind="stable"
        )[:, :k]
    assert [
        [entry["id"] for entry in entries] for entries in neighbours.to_pylist()
    ] == expected.tolist()


@pytest.mark.parametrize(
    ("metric", "k", "block_rows"),
    [("euclidean", 5, 150), ("manhattan", 60, 50), ("euclidean", 5, 10_000)],
)
def test_knn_join_is_exact_regardless_of_block_size(frame, metric, k, block_rows):
    rng = np.random.default_rng(3)
    points = make_skewed_points(rng, 1200)
    queries = make_skewed_points(rng, 300)
    invalid_rows = [
        (-1, None, 0.0, 0.0),
        (-2, float("nan"), 0.0, 0.0),
        (-3, 0.0, float("inf"), 0.0),
    ]
    result_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries) + invalid_rows),
        frame(POINT_SCHEMA, to_keyed_rows(points) + invalid_rows),
        FEATURE_COLUMNS,
        "key",
        Rule(k, metric, decimals=6),
        block_rows,
    )
    reduced_distances = pairwise_distances(queries, points, metric)
    distances = (
        np.sqrt(reduced_distances) if metric == "euclidean" else reduced_distances
    )
    nearest = np.argsort(np.round(reduced_distances, 6), axis=1, kind="stable")[:, :k]
    expected = [
        (q, rank + 1, row, distances[q, row])
        for (q, rank), row in np.ndenumerate(nearest)
    ]
    assert_rows(result_df, expected)


def test_knn_join_is_exact_when_queries_skew_to_one_block(frame):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 3))
    queries = rng.normal(size=(1500, 3)) * 0.01 + 2
    result_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries)),
        frame(POINT_SCHEMA, to_keyed_rows(points)),
        FEATURE_COLUMNS,
        "key",
        Rule(1),
        200,
    )
    assert to_sorted_rows(result_df, "key", "neighbour_id") == list(
        enumerate(pairwise_distances(queries, points).argmin(axis=1))
    )


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_query_planning_scales_to_many_columns(frame, block_rows):
    points = np.random.default_rng(12).integers(0, 2, (400, 40))
    feature_columns = [f"x{axis}" for axis in range(40)]
    df = frame(
        f"key bigint, {expand_template('@ int', feature_columns)}, label bigint",
        to_keyed_rows(points, range(400)),
    )
    model = KnnClassifier(k=1, block_rows=block_rows).fit(
        df, Roles(feature_columns, "label", "key")
    )
    assert checkpoint(model.predict(df)).where("prediction = key").count() == 400


def test_knn_join_returns_no_rows_for_empty_queries(frame):
    points_df = frame(
        POINT_SCHEMA, to_keyed_rows(np.random.default_rng(5).normal(size=(100, 3)))
    )
    assert (
        knn_join(
            frame(POINT_SCHEMA, []),
            points_df,
            FEATURE_COLUMNS,
            "key",
            Rule(3),
            block_rows=20,
        ).count()
        == 0
    )


def test_hamming_join_is_exact_when_only_queries_fit_broadcast_threshold(
    frame, monkeypatch
):
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", 20_000)
    points = np.random.default_rng(17).integers(0, 30, (900, 3)) * 1.0
    queries = np.array([[1.0, 2, 3], [99, 99, 99]])
    result_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries)),
        frame(POINT_SCHEMA, to_keyed_rows(points)),
        FEATURE_COLUMNS,
        "key",
        Rule(6, "hamming"),
    )
    nearest = np.argsort(
        pairwise_distances(queries, points, "hamming"), axis=1, kind="stable"
    )[:, :6]
    assert to_sorted_rows(result_df, "key", "neighbour_id") == sorted(
        (q, row) for (q, _), row in np.ndenumerate(nearest)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 25])
def test_hamming_join_is_exact_with_skewed_keys_and_unseen_values(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(14)
    points = rng.integers(0, 40, (300, 3)) * 1.0
    queries = rng.integers(0, 80, (60, 3)) * 1.0
    points[::3, 0] = queries[::3, 0] = 0
    result_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries)),
        frame(POINT_SCHEMA, to_keyed_rows(points)),
        FEATURE_COLUMNS,
        "key",
        Rule(8, "hamming"),
        10,
    )
    distances = pairwise_distances(queries, points, "hamming")
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :8]
    assert_rows(
        result_df,
        [
            (q, rank + 1, row, distances[q, row])
            for (q, rank), row in np.ndenumerate(nearest)
        ],
    )


def test_saved_hamming_model_accepts_unencoded_categories(frame, location):
    schema = "point string, weight int, label string"
    train_df = frame(
        schema,
        [(None, 1, "x"), ("", 1, "y"), ("", None, "y"), ("a", 2, "z"), ("a", 1, None)],
    )
    save_state(
        HammingClassifier(k=1).fit(train_df, Roles(["point", "weight"], "label")),
        Snapshots(location),
    )
    queries_df = frame(
        schema,
        [(None, 1, "first"), (None, 1, "again"), ("", 7, "one off"), ("A", 7, "far")],
    )
    predictions_df = (
        load_state(Snapshots(location))
        .predict(queries_df)
        .select("label", "prediction", "n_voters")
    )
    assert_rows(
        predictions_df,
        [("first", "x", 1), ("again", "x", 1), ("one off", "y", 2), ("far", "y", 4)],
    )


def test_all_training_rows_vote_when_fewer_than_k(frame):
    train_df = frame(
        f"{POINT_SCHEMA}, label string",
        [(0, 1, 1, 1, "y"), (1, 1, 1, 1, "y"), (2, 2, 2, 2, "x")],
    )
    model = KnnClassifier(k=5, metric="hamming", share_ties=True).fit(
        train_df, Roles(FEATURE_COLUMNS, "label")
    )
    predictions_df = model.predict(
        frame(POINT_SCHEMA, [(0, 1, 1, 2), (1, 2, 2, 2), (2, None, 1, 1)])
    )
    expected = [(0, 2.0, 3, "y"), (1, 3.0, 3, "y"), (2, None, 0, None)]
    assert_rows(
        predictions_df.select("key", "neighbour_radius", "n_voters", "prediction"),
        expected,
    )


def test_approximate_join_meets_error_bound_and_is_independent_of_size_limits(
    frame, monkeypatch
):
    monkeypatch.setattr(index, "APPROXIMATE_BLOCK_ROWS", 400)
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 3))
    queries = rng.normal(size=(400, 3))
    rule = Rule(5, slack=0.75)
    result_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries)),
        frame(POINT_SCHEMA, to_keyed_rows(points)),
        FEATURE_COLUMNS,
        "key",
        rule,
        400,
    )
    distances = np.array([row[3] for row in to_sorted_rows(result_df)]).reshape(400, 5)
    exact_distances = np.sqrt(
        np.sort(pairwise_distances(queries, points), axis=1)[:, :5]
    )
    assert (distances <= 1.75 * exact_distances).all()
    assert (distances <= exact_distances[:, 4:] + 1e-9).mean() >= 0.9
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", 0)
    no_broadcast_df = knn_join(
        frame(POINT_SCHEMA, to_keyed_rows(queries)),
        frame(POINT_SCHEMA, to_keyed_rows(points)),
        FEATURE_COLUMNS,
        "key",
        rule,
        10_000,
    )
    assert to_sorted_rows(no_broadcast_df) == to_sorted_rows(result_df)


@pytest.mark.parametrize("n_stored", [2990, 3000])
def test_single_block_approximate_join_matches_with_and_without_broadcast(
    frame, monkeypatch, n_stored
):
    monkeypatch.setattr(index, "APPROXIMATE_BLOCK_ROWS", 3000)
    rng = np.random.default_rng(n_stored)
    rule = Rule(5, slack=3.0)
    points_df, queries_df = (
        frame(POINT_SCHEMA, to_keyed_rows(rng.normal(size=(size, 3))))
        for size in (n_stored, 400)
    )
    broadcast_result = to_sorted_rows(
        knn_join(queries_df, points_df, FEATURE_COLUMNS, "key", rule)
    )
    assert broadcast_result != to_sorted_rows(
        knn_join(queries_df, points_df, FEATURE_COLUMNS, "key", Rule(5))
    )
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", 0)
    assert (
        to_sorted_rows(knn_join(queries_df, points_df, FEATURE_COLUMNS, "key", rule))
        == broadcast_result
    )


@pytest.mark.parametrize(
    ("step", "options", "not_used"),
    [
        (1.0, {"block_rows": 500}, "ScoreGrid.similarity_sums"),
        (0.37, {"block_rows": 500}, "ScoreGrid.similarity_sums"),
        (1e7, {"block_rows": 500}, "ScoreGrid.similarity_sums"),
        (1e13, {"block_rows": 500}, "ScoreGrid.similarity_sums"),
        (1.0, {"block_rows": 500, "score_range": (-3, 8)}, None),
        (1.0, {"block_rows": 200, "score_range": (-2, 7)}, None),
        (0.5, {"block_rows": 500, "score_range": (-1, 4)}, None),
        (11.0, {"score_range": (-99, 99)}, "_sums_by_tiles"),
    ],
)
def test_tiled_and_grid_typicality_match_brute_force(
    frame, monkeypatch, step, options, not_used
):
    if not_used:
        monkeypatch.delattr(f"{typicality.__name__}.{not_used}")
    monkeypatch.setattr(halves, "_PAIRS_PER_TERM", 0)
    rng = np.random.default_rng(8)
    points = rng.integers(-3, 9, (1500, 3)) * step
    labels = np.array(["alone", *rng.choice(["x", "y", "z"], len(points) - 1)])
    df = frame(
        f"{POINT_SCHEMA}, label string",
        [*to_keyed_rows(points, labels), (-1, 0.0, 0.0, 0.0, None)],
    )

    similarity = 1 / (1 + np.sqrt(pairwise_distances(points, points)))
    np.fill_diagonal(similarity, 0)
    expected = [(0, None)]
    for key in range(1, len(points)):
        same_class = labels == labels[key]
        within_class_mean = similarity[key, same_class].sum() / (same_class.sum() - 1)
        expected.append((key, within_class_mean / similarity[key, ~same_class].mean()))
    assert_rows(
        typicality.with_typicality(df, FEATURE_COLUMNS, "label", **options).select(
            "key", "typicality"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("span", "n_sources", "n_targets"),
    [(0, 3, 3), (5, 200, 90), (99, 90, 200), (5, 0, 9), (5, 9, 0)],
)
@pytest.mark.parametrize(
    "summing", [sums_by_halves, halves.sums_by_pairs, halves.tile_sums]
)
def test_tile_sums_match_brute_force_to_twelve_digits(
    summing, span, n_sources, n_targets
):
    rng = np.random.default_rng(15)
    size = n_sources + n_targets
    points = rng.integers(-span, span + 1, (size, 9)) * 1.0
    labels = rng.integers(0, 2, size)
    weights = rng.integers(1, 50, size)
    is_source = np.arange(size) < n_sources
    columns = {"head": points[:, :5].tolist(), "tail": points[:, 5:].tolist()}
    tile = pa.table(
        {
            "entry": np.arange(size),
            **columns,
            "label": labels,
            "weight": weights,
            "is_source": is_source,
        }
    )
    weighted_similarity = weights[is_source] / (
        1 + np.sqrt(pairwise_distances(points[~is_source], points[is_source]))
    )
    same_class = labels[~is_source, None] == labels[is_source]
    sums = summing(tile)
    np.testing.assert_allclose(
        sums["same"], weighted_similarity.sum(axis=1, where=same_class), rtol=1e-12
    )
    np.testing.assert_allclose(
        sums["other"], weighted_similarity.sum(axis=1, where=~same_class), rtol=1e-12
    )


def test_large_tile_is_summed_in_bounded_memory():
    rng, size = np.random.default_rng(20), 150_000
    points = rng.integers(1, 11, (size, 9)) * 1.0
    labels = np.arange(size) % 2
    is_source = np.arange(size) >= 3
    columns = {
        "head": points[:, :5].tolist(),
        "tail": points[:, 5:].tolist(),
        "is_source": is_source,
    }
    tile = pa.table(
        {
            "entry": np.arange(size),
            **columns,
            "label": labels,
            "weight": np.ones(size, int),
        }
    )
    tracemalloc.start()
    try:
        sums, (_, peak_bytes) = sums_by_halves(tile), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * tile.nbytes
    similarity = 1 / (1 + np.sqrt(pairwise_distances(points[:3], points[3:])))
    same_class = labels[:3, None] == labels[3:]
    np.testing.assert_allclose(
        sums["same"], (similarity * same_class).sum(axis=1), rtol=1e-12
    )
    np.testing.assert_allclose(
        sums["other"], (similarity * ~same_class).sum(axis=1), rtol=1e-12
    )


def test_tile_with_repeated_subvectors_skips_pairwise_summation(monkeypatch):
    points = np.tile(np.indices((4,) * 6).reshape(6, -1).T * 1.0, (2, 1))
    is_source, entry_ids = np.divmod(np.arange(len(points)), len(points) // 2)
    columns = {
        "head": points[:, :3].tolist(),
        "tail": points[:, 3:].tolist(),
        "is_source": is_source == 1,
    }
    tile = pa.table(
        {
            "entry": entry_ids,
            **columns,
            "label": entry_ids % 3,
            "weight": 1 + entry_ids % 5,
        }
    )
    expected = halves.sums_by_pairs(tile)
    monkeypatch.delattr(halves, "sums_by_pairs")
    np.testing.assert_allclose(halves.tile_sums(tile), expected, rtol=1e-12)


def test_score_grid_contains_only_integers_in_range(frame):
    df = frame(
        POINT_SCHEMA,
        [(key, value, 1, 1) for key, value in enumerate([1, 10, 2.5, 0, 99])],
    )
    assert to_sorted_rows(
        df.where(typicality.ScoreGrid.spanning(FEATURE_COLUMNS, 1, 10).holds()), "key"
    ) == [(0,), (1,)]
    with pytest.raises(ConfigError):
        typicality.ScoreGrid.spanning(FEATURE_COLUMNS, 1, 1000)


def reference_condensed_size(points: np.ndarray, labels: np.ndarray) -> int:
    """Return the number of prototypes selected by the sequential condensed nearest neighbour rule.

    Each pass adds the misclassified points to the prototype set, until no point is misclassified.
    """
    distances = pairwise_distances(points, points)
    prototype_indices = [0]
    size = 0
    while size < len(prototype_indices):
        size = len(prototype_indices)
        for i, label in enumerate(labels):
            if (
                labels[prototype_indices[distances[i, prototype_indices].argmin()]]
                != label
            ):
                prototype_indices = sorted([*prototype_indices, i])
    return size


def assert_small_and_consistent(
    points: np.ndarray, labels: np.ndarray, is_prototype: np.ndarray
) -> None:
    assert (
        labels[is_prototype][
            pairwise_distances(points, points[is_prototype]).argmin(axis=1)
        ]
        == labels
    ).all()
    assert is_prototype.sum() <= 2 * reference_condensed_size(points, labels)


@pytest.mark.parametrize("noise", [0.0, 8.0])
def test_condensed_set_is_consistent_and_near_reference_size(frame, noise):
    rng = np.random.default_rng(9)
    points = np.unique(rng.integers(0, 30, (1600, 3)), axis=0) * 1.0
    points = points[np.abs(points[:, 0] - 15) > 3]
    labels = points[:, 0] + rng.normal(size=len(points)) * noise > 15
    df = frame(f"{POINT_SCHEMA}, label boolean", to_keyed_rows(points, labels.tolist()))
    prototype_flags = to_sorted_rows(
        condense(df, FEATURE_COLUMNS, "label", "key"), "key", "stored"
    )
    assert_small_and_consistent(
        points, labels, np.array([is_prototype for _, is_prototype in prototype_flags])
    )


@pytest.mark.parametrize("noise", [0.0, 0.5])
def test_condensed_set_is_consistent_and_near_reference_size_with_small_tasks(
    frame, monkeypatch, noise
):
    monkeypatch.setattr(f"{condense.__module__}.TASK_POINTS", 128)
    monkeypatch.setattr(f"{condense.__module__}.CELL_POINTS", 8)
    rng = np.random.default_rng(19)
    points = rng.normal(size=(2000, 3))
    labels = np.where(
        points[:, 0] + rng.normal(size=len(points)) * noise > 0, "high", "low"
    )
    df = frame(f"{POINT_SCHEMA}, label string", to_keyed_rows(points, labels.tolist()))
    string_key_df = df.selectExpr(
        "format_string('%04d', key) AS key", *FEATURE_COLUMNS, "label"
    )
    prototype_flags = to_sorted_rows(
        condense(string_key_df, FEATURE_COLUMNS, "label", "key"), "key", "stored"
    )
    assert_small_and_consistent(
        points, labels, np.array([is_prototype for _, is_prototype in prototype_flags])
    )


def test_condensed_set_is_identical_for_broadcast_and_partitioned_search(frame):
    points = np.random.default_rng(11).normal(size=(120, 3))
    df = frame(
        f"{POINT_SCHEMA}, label boolean",
        to_keyed_rows(points, (points[:, 0] > 0).tolist()),
    )
    broadcast_result, partitioned_result = (
        to_sorted_rows(condense(df, FEATURE_COLUMNS, "label", "key", block_rows))
        for block_rows in (10_000, 10)
    )
    assert (
        broadcast_result == partitioned_result
        and sum(row[-1] for row in broadcast_result) > 10
    )


def test_condensed_model_reproduces_training_labels(frame):
    points = np.random.default_rng(10).normal(size=(400, 3))
    df = frame(
        f"{POINT_SCHEMA}, label boolean",
        to_keyed_rows(points, (points.sum(axis=1) > 0).tolist()),
    )
    model = CondensedClassifier().fit(df, Roles(FEATURE_COLUMNS, "label", "key"))
    assert model.stored.count < 120
    assert model.predict(df).where("label = prediction").count() == 400
