"""Test PCA on high-dimensional vectors against a NumPy SVD reference."""

import numpy as np
import pytest

from tablemill import load_state, save_state
from tablemill.errors import FitError
from tablemill.operators.extraction import PrincipalComponents, VectorComponents
from tablemill.primitives import subspace
from tablemill.queries import transforms
from tablemill.queries.shared_sql import expand_template
from tablemill.sources.storage import Snapshots
from tests.support import assert_rows, select


def reference_pca_projection(
    points: np.ndarray, n_components: int
) -> list[list[float]]:
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return (
        centred
        @ axes.T
        * np.sign(axes[range(n_components), np.abs(axes).argmax(axis=1)])
    ).tolist()


def test_embedding_pca_matches_numpy(spark, sf_dir):
    embeddings_pdf = select(sf_dir, "FROM embeddings")
    expected = zip(
        embeddings_pdf.vec_id,
        reference_pca_projection(np.stack(embeddings_pdf.embedding).astype(float), 8),
    )
    assert_rows(transforms.project_pca_wide(spark, sf_dir), expected, 1e-7)


def test_plan_and_aggregate_sizes_do_not_grow_quadratically_with_dimension(
    frame, monkeypatch
):
    pass_sizes = []
    original_sum = subspace.sum_over_batches

    def sum_spy(df, partial_sum_fn, shape):
        pass_sizes.append(
            (len(df._jdf.queryExecution().analyzed().toString()), np.prod(shape))
        )
        return original_sum(df, partial_sum_fn, shape)

    monkeypatch.setattr(subspace, "sum_over_batches", sum_spy)
    max_sizes = {}
    for n_features in (40, 1200):
        points = 1e6 + np.random.default_rng(51).normal(
            size=(400, n_features)
        ) / np.sqrt(1 + np.arange(n_features))
        df = frame(
            "key bigint, vector array<double>", enumerate(points.tolist())
        ).coalesce(2)
        projected_df = (
            VectorComponents("vector", 4).fit(df).transform(df).drop("vector")
        )
        assert_rows(projected_df, enumerate(reference_pca_projection(points, 4)), 1e-6)
        assert len(pass_sizes) <= 12
        max_sizes[n_features], pass_sizes[:] = np.max(pass_sizes, axis=0), []
    assert (max_sizes[1200] <= max_sizes[40] * [1.1, 30]).all()


def test_iterative_pca_on_many_columns_matches_numpy(frame):
    points = np.random.default_rng(52).normal(size=(90, 50)).cumsum(axis=1)
    columns = [f"x{i}" for i in range(50)]
    df = frame(
        expand_template("@ double", columns), [*points.tolist(), [None] * 50]
    ).coalesce(1)
    projected_df = (
        PrincipalComponents(columns, 2).fit(df).transform(df).select("pc1", "pc2")
    )
    assert_rows(
        projected_df, [*reference_pca_projection(points, 2), (None, None)], 1e-7
    )


def test_incomplete_vectors_are_neither_fitted_nor_projected(frame, location):
    points = np.random.default_rng(53).normal(size=(5, 3))
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 2.0],
        [1.0, 2.0, float("nan")],
        [1.0, 2.0, -float("inf")],
    ]
    df = frame(
        "key bigint, vector array<double>",
        enumerate(invalid[:3] + points.tolist() + invalid[3:]),
    ).coalesce(1)
    save_state(VectorComponents("vector", 2).fit(df), Snapshots(location))
    projected_df = load_state(Snapshots(location)).transform(df).drop("vector")
    assert_rows(
        projected_df,
        enumerate([None] * 3 + reference_pca_projection(points, 2) + [None] * 3),
    )
    assert_rows(projected_df.where("key = 0"), [(0, None)])
    for too_few_rows_filter in ("key = 3", "key = 0", "key < 0"):
        with pytest.raises(FitError):
            VectorComponents("vector", 2).fit(df.where(too_few_rows_filter))
