"""Leading principal axes of high-dimensional vectors, computed by block subspace iteration.

The covariance matrix is never materialized. Each pass multiplies it by a thin block of vectors using two matrix
products per batch, so the per-row cost and the data collected scale linearly, not quadratically, with the dimension.
Axes are estimated from the subspace spanned by several recent blocks rather than the last one alone, which needs far
fewer passes when the eigenvalues are clustered. Each new block is built from the residuals of the current axes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.hashing import DEFAULT_SEED
from tablemill.primitives.sums import sum_over_batches

_OVERSAMPLING_DIMS = 16
_MAX_BASIS_BLOCKS = 8


class PrincipalAxes(NamedTuple):
    """Orthonormal axes as rows, by descending sample variance. ``passes`` excludes the pass that computes the mean."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    passes: int
    converged: bool


def is_complete(vector: Column, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, all finite. A null element makes the NaN check null."""
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (
        (F.array_size(vector) == width)
        & ~F.array_contains(vector, math.nan)
        & is_bounded
    )


def compute_principal_axes(
    rows: DataFrame,
    vector: Column,
    width: int,
    count: int,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> PrincipalAxes | None:
    """Compute the top ``count`` principal axes of the complete vectors, or ``None`` given fewer than two such vectors.

    The iteration converges once no axis has a residual norm above ``tolerance`` times the largest variance.
    """
    df = rows.select(vector.alias("vector")).where(is_complete(F.col("vector"), width))

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.asarray(batch["vector"].flatten(), dtype=float).reshape(-1, width)

    n_rows, *sums = sum_over_batches(
        df, lambda batch: np.append(len(batch), to_matrix(batch).sum(0)), (1 + width,)
    )
    if n_rows < 2:
        return None
    mean = np.array(sums) / n_rows

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        def compute_batch_product(batch: pa.RecordBatch) -> np.ndarray:
            centered = to_matrix(batch) - mean
            return centered.T @ (centered @ block)

        return sum_over_batches(df, compute_batch_product, block.shape) / (n_rows - 1)

    block_size = min(width, count + max(count, _OVERSAMPLING_DIMS))
    basis = cov_basis = np.empty((width, 0))
    residuals = np.random.default_rng(DEFAULT_SEED).normal(size=(width, block_size))
    for n_passes in range(1, max_passes + 1):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        cov_basis = np.hstack([cov_basis, apply_covariance(block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ cov_basis)
        top_indices = np.argsort(-eigvals)[: _MAX_BASIS_BLOCKS * block_size]
        eigvals = eigvals[top_indices]
        basis = basis @ eigvecs[:, top_indices]
        cov_basis = cov_basis @ eigvecs[:, top_indices]
        residuals = (cov_basis - basis * eigvals)[:, :block_size]
        converged = (
            len(eigvecs) == width
            or np.linalg.norm(residuals[:, :count], axis=0).max()
            <= tolerance * eigvals[0]
        )
        if converged:
            break
    return PrincipalAxes(
        mean, basis.T[:count], eigvals[:count], n_passes, bool(converged)
    )
