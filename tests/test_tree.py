"""Test decision trees on continuous features against a brute-force split search and recursive pruning."""

import numpy as np
import pytest

from tablemill import Roles
from tablemill.models import cuts, tree
from tablemill.models.tree import DecisionTree
from tablemill.queries import runs
from tablemill.sources.tables import SHELLFISH_MEASUREMENTS
from tests.support import assert_rows
from tests.test_models import matrix, load_abalone

ROLES = Roles(["a", "b", "c"], "label")
ROW_SCHEMA = "key bigint, a double, b double, c double, label int"


def bits(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return -(counts * np.log2(np.where(counts, probabilities, 1))).sum(axis=-1)


def fit_reference_tree(points: np.ndarray, labels: np.ndarray, depth: int) -> tuple:
    """Fit a tree by brute force. Leaves are ``(counts,)``; other nodes are ``(counts, feature, threshold, left, right)``."""
    counts, candidates = np.bincount(labels, minlength=3), []
    for feature, column in enumerate(points.T if depth else ()):
        values = np.unique(column)
        left_counts = (column <= values[:, None]) @ np.eye(3)[labels]
        gains = (bits(counts) - bits(left_counts) - bits(counts - left_counts)) / len(
            labels
        )
        candidates += [(gain, feature, value) for gain, value in zip(gains, values)]
    if (
        best_gain := max((candidate[0] for candidate in candidates), default=0)
    ) <= 1e-12:
        return (counts,)
    _, feature, threshold = next(
        candidate for candidate in candidates if candidate[0] >= best_gain - 1e-12
    )
    masks = points[:, feature] <= threshold, points[:, feature] > threshold
    return (
        counts,
        feature,
        threshold,
        *(fit_reference_tree(points[mask], labels[mask], depth - 1) for mask in masks),
    )


def predict_reference_tree(node: tuple, point: np.ndarray, depth: int = 0) -> tuple:
    if len(node) == 1:
        return depth, node[0].argmax(), node[0].max() / node[0].sum()
    return predict_reference_tree(
        node[3 + int(point[node[1]] > node[2])], point, depth + 1
    )


def prune(node: tuple, points: np.ndarray, labels: np.ndarray) -> tuple:
    if len(node) == 1:
        return node
    masks = points[:, node[1]] <= node[2], points[:, node[1]] > node[2]
    subtree = *node[:3], *(
        prune(child, points[mask], labels[mask]) for child, mask in zip(node[3:], masks)
    )
    errors = sum(
        predict_reference_tree(subtree, point)[1] != label
        for point, label in zip(points, labels)
    )
    return subtree if (labels != node[0].argmax()).sum() > errors else node[:1]


@pytest.fixture(scope="module")
def noisy(frame):
    """Build noisy data: a third of ``a`` is constant, ``b`` has 0.0 and -0.0, and ``c`` copies ``a`` to force tied splits."""
    rng = np.random.default_rng(31)
    a = np.where(rng.random(900) < 1 / 3, 0.25, rng.normal(size=900))
    b = np.round(rng.normal(size=900), 1)
    points = np.column_stack([a, b, a])
    labels = np.digitize(a * b + rng.normal(size=900) / 3, [-0.3, 0.3])
    return (
        points,
        labels,
        frame(ROW_SCHEMA, zip(range(900), *points.T.tolist(), labels.tolist())),
    )


def predictions(model, df):
    return model.predict(df).select("key", "leaf_depth", "prediction", "confidence")


@pytest.mark.parametrize(
    "ranges, broadcast_bytes", [(1, 1 << 25), (9, 0), (2000, 1 << 25)]
)
def test_tree_is_invariant_to_range_count_and_collects_only_best_splits(
    noisy, monkeypatch, ranges, broadcast_bytes
):
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", broadcast_bytes)
    collected_splits, original_cut_cls = [], cuts.Cut
    monkeypatch.setattr(
        cuts, "Cut", lambda *row: collected_splits.append(row) or original_cut_cls(*row)
    )
    points, labels, df = noisy
    model = DecisionTree(max_depth=4, ranges=ranges).fit(df, ROLES)
    reference = fit_reference_tree(points, labels, 4)
    assert_rows(
        predictions(model, df),
        [
            (key, *predict_reference_tree(reference, point))
            for key, point in enumerate(points)
        ],
    )
    assert len(collected_splits) == len(model.nodes) // 2 and {
        node.feature for node in model.nodes
    } == {"a", "b", None}


def test_depth_grid_and_pruning_match_reference(noisy, monkeypatch):
    monkeypatch.setattr(tree, "MAX_NESTED_NODES", 9)
    points, labels, df = noisy
    train_df = df.where("key < 600")
    validation_df = df.where("key >= 600")
    stump, shallow, deep = DecisionTree().fit_grid(
        [{"max_depth": depth} for depth in (0, 2, 6)], train_df, ROLES
    )
    references = [
        fit_reference_tree(points[:600], labels[:600], depth) for depth in (0, 2, 6)
    ]
    pruned = DecisionTree(prune=True).refine(deep, validation_df, ROLES)
    for model, reference in zip(
        [stump, shallow, deep, pruned],
        [*references, prune(references[-1], points[600:], labels[600:])],
    ):
        assert_rows(
            predictions(model, df),
            [
                (key, *predict_reference_tree(reference, point))
                for key, point in enumerate(points)
            ],
        )
    assert (
        1 < len(pruned.nodes) < len(deep.nodes)
        and deep.pruned(validation_df.limit(0), "label") == stump
    )


@pytest.mark.parametrize("has_rare_value", [False, True])
def test_discrete_features_skip_second_scan_unless_rare_value_shares_range(
    frame, monkeypatch, has_rare_value
):
    rng = np.random.default_rng(32)
    points = rng.integers(0, 4, (3000, 3)) * 1.0
    labels = (points[:, 0] > 1) * 1 + (points[:, 1] > 2)
    if has_rare_value:
        points[0], labels[0] = (1.5, 0, 0), 1
    else:
        monkeypatch.delattr(cuts.SplitFinder, "_cuts_inside")
    df = frame(ROW_SCHEMA, zip(range(3000), *points.T.tolist(), labels.tolist()))
    reference = fit_reference_tree(points, labels, 3)
    model = DecisionTree(max_depth=3, ranges=7).fit(df, ROLES)
    assert_rows(
        predictions(model, df),
        [
            (key, *predict_reference_tree(reference, point))
            for key, point in enumerate(points)
        ],
    )


def test_does_not_split_without_information_gain(frame):
    rows = [
        (0, float(a), float(b), 1e300, (a + b) % 2) for a in range(6) for b in range(6)
    ]
    assert len(DecisionTree(ranges=2).fit(frame(ROW_SCHEMA, rows), ROLES).nodes) == 1


def test_abalone_training_run_matches_pruned_reference_tree(spark, tables_dir):
    abalone_pdf = load_abalone(tables_dir)
    complete_pdf = abalone_pdf.dropna(subset=[*SHELLFISH_MEASUREMENTS, "rings"])
    train_pdf, validation_pdf = (
        complete_pdf[complete_pdf.split == split] for split in ("train", "validation")
    )
    unpruned = fit_reference_tree(
        matrix(train_pdf, SHELLFISH_MEASUREMENTS),
        train_pdf.ring_class.to_numpy(int),
        10,
    )
    pruned = prune(
        unpruned,
        matrix(validation_pdf, SHELLFISH_MEASUREMENTS),
        validation_pdf.ring_class.to_numpy(int),
    )
    expected = [
        (
            key,
            *(
                [None] * 3
                if np.isnan(point).any()
                else predict_reference_tree(pruned, point)
            ),
        )
        for key, point in zip(
            abalone_pdf.row_id, matrix(abalone_pdf, SHELLFISH_MEASUREMENTS)
        )
    ]
    assert_rows(runs.training_run_continuous_tree(spark, tables_dir), expected)
