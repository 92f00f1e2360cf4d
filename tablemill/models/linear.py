"""Least squares and linear discriminant analysis, solved from sufficient statistics aggregated in one scan.

Predictions are native column expressions, so scoring runs entirely in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.functions.numeric import all_finite, weighted_sum
from tablemill.models.base import (
    ClassLabels,
    Learner,
    Model,
    Roles,
    MultiHoldoutLearner,
)
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.preparation import build_state_table
from tablemill.operators.splitting import Holdouts
from tablemill.primitives.moments import (
    ScatterStats,
    compute_scatter,
    compute_scatter_by_group,
)

INTERCEPT = "intercept"
# Directions with less than this fraction of the largest variance are treated as rounding error.
_SINGULAR_THRESHOLD = 1e-13
_WELL_CONDITIONED_THRESHOLD = 1e-6


@dataclass(frozen=True)
class LinearModel(Model):
    """Predicts an intercept plus a weighted sum of the features."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float
    n_train: int | None = None

    def score(self) -> Column:
        return F.when(
            all_finite(self.features),
            weighted_sum(self.features, self.weights, self.intercept),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.score())

    def describe(self, spark: SparkSession) -> DataFrame:
        terms = [(INTERCEPT, self.intercept), *zip(self.features, self.weights)]
        return build_state_table(
            spark, [(term, "coefficient", value) for term, value in terms]
        )


def _compute_scale_factors(matrix: np.ndarray) -> np.ndarray:
    """Return divisors that scale a scatter matrix to a unit diagonal, so feature units don't affect its rank."""
    diagonal = np.diag(matrix)
    return np.sqrt(np.where(diagonal > 0, diagonal, 1.0))


def solve_scaled(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a possibly singular symmetric system, taking the minimum-norm solution after scaling to a unit diagonal."""
    scale = _compute_scale_factors(matrix)
    return (
        np.linalg.lstsq(
            matrix / np.outer(scale, scale), rhs / scale, _SINGULAR_THRESHOLD
        )[0]
        / scale
    )


@dataclass(frozen=True)
class LeastSquares(MultiHoldoutLearner):
    """Ordinary least squares with an intercept. Takes one scan, or two if features are nearly collinear.

    Constant and perfectly collinear features are supported; one of the equally optimal solutions is returned.
    """

    def fit(self, train: DataFrame, roles: Roles) -> LinearModel:
        return self._solve(
            compute_scatter(train, [*roles.features, roles.label]), train, roles
        )

    def fit_and_predict_each(
        self, df: DataFrame, roles: Roles, holdouts: Holdouts
    ) -> DataFrame:
        train, scores = df.where(holdouts.trains), []
        holdout_stats = compute_scatter_by_group(
            train, [*roles.features, roles.label], holdouts.number
        )
        for i in range(holdouts.count):
            in_split = holdouts.number == i
            scores.append(
                F.when(
                    in_split,
                    self._solve(
                        holdout_stats.get(i), train.where(in_split), roles
                    ).score(),
                )
            )
        return df.where(~holdouts.trains).withColumn(PREDICTION, F.coalesce(*scores))

    def _solve(
        self, stats: ScatterStats | None, train: DataFrame, roles: Roles
    ) -> LinearModel:
        if stats is None:
            raise FitError("there are no usable training rows")
        feature_scatter = stats.matrix[:-1, :-1]
        scale = _compute_scale_factors(feature_scatter)
        eigenvalues, eigenvectors = np.linalg.eigh(
            feature_scatter / np.outer(scale, scale)
        )
        if eigenvalues[0] > _WELL_CONDITIONED_THRESHOLD:
            weights = solve_scaled(feature_scatter, stats.matrix[:-1, -1])
        else:
            has_variance = np.diag(feature_scatter) > 0
            weights = _solve_in_rotated_basis(
                eigenvectors.T[::-1] * has_variance / scale,
                train,
                roles,
                stats.mean[:-1],
            )
        intercept = stats.mean[-1] - weights @ stats.mean[:-1]
        return LinearModel(
            roles.features, weights.tolist(), float(intercept), stats.count
        )


def _solve_in_rotated_basis(
    axes: np.ndarray, train: DataFrame, roles: Roles, centre: np.ndarray
) -> np.ndarray:
    """Compute least-squares weights from a scan of the features projected onto ``axes``, highest variance first.

    Cross-product sums lose the small differences between nearly collinear features, for example when one extreme
    outlier dominates them all. Projecting puts each such difference in its own column, which preserves its precision.
    """
    projections = {
        f"_axis_{i}": weighted_sum(roles.features, axis, centre=centre)
        for i, axis in enumerate(axes)
    }
    stats = compute_scatter(train.withColumns(projections), [*projections, roles.label])
    matrix = stats.matrix
    noise_floor = _SINGULAR_THRESHOLD**2 * (
        1 + stats.count * np.square(np.abs(axes) @ np.abs(centre))
    )
    pivots, residual = [], matrix
    for i in range(len(axes)):
        if residual[i, i] > noise_floor[i]:
            pivots.append(i)
            residual = residual - np.outer(residual[i], residual[i]) / residual[i, i]
    return (
        solve_scaled(matrix[np.ix_(pivots, pivots)], matrix[pivots, -1]) @ axes[pivots]
    )


@dataclass(frozen=True)
class DiscriminantModel(Model):
    """Computes one linear score per class. ``confidence`` is the posterior probability of the predicted class."""

    features: Sequence[str]
    classes: ClassLabels
    centre: Sequence[float]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        scores = [
            weighted_sum(self.features, weights, intercept, self.centre)
            for weights, intercept in zip(self.weights, self.intercepts)
        ]
        return self.classes.most_probable(df, scores, self.features)

    def describe(self, spark: SparkSession) -> DataFrame:
        entries = [
            (name, "centre", value) for name, value in zip(self.features, self.centre)
        ]
        for label, weights, intercept in zip(
            self.classes.values, self.weights, self.intercepts
        ):
            terms = [(INTERCEPT, intercept), *zip(self.features, weights)]
            entries += [(term, f"coefficient:{label}", value) for term, value in terms]
        return build_state_table(spark, entries)


@dataclass(frozen=True)
class LinearDiscriminant(Learner):
    """Linear discriminant analysis: Gaussian classes with a pooled covariance and training frequencies as priors.

    A singular covariance raises ``FitError``. ``shrinkage`` prevents this by adding that fraction of each feature's
    overall variance to its within-class variance.
    """

    shrinkage: float = 0.0

    def fit(self, train: DataFrame, roles: Roles) -> DiscriminantModel:
        by_class = dict(
            sorted(
                compute_scatter_by_group(
                    roles.usable(train), roles.features, F.col(roles.label)
                ).items()
            )
        )
        n_rows = sum(stats.count for stats in by_class.values())
        dof = n_rows - len(by_class)
        if not n_rows or not (dof or self.shrinkage):
            raise FitError(
                "the pooled covariance needs more training rows than classes"
            )
        covariance = sum(stats.matrix for stats in by_class.values()) / max(dof, 1)
        centre = sum(stats.count * stats.mean for stats in by_class.values()) / n_rows
        offsets = np.array([stats.mean - centre for stats in by_class.values()])

        scale = _compute_scale_factors(covariance + offsets.T @ offsets)
        scaled_cov = covariance / np.outer(scale, scale) + self.shrinkage * np.eye(
            len(scale)
        )
        if np.linalg.eigvalsh(scaled_cov)[0] <= _SINGULAR_THRESHOLD:
            raise FitError("the pooled covariance is singular")
        weights = np.linalg.solve(scaled_cov, (offsets / scale).T).T / scale
        log_priors = np.array(
            [math.log(stats.count / n_rows) for stats in by_class.values()]
        )
        intercepts = log_priors - (weights * offsets).sum(axis=1) / 2
        classes = ClassLabels(list(by_class), roles.label_type(train))
        return DiscriminantModel(
            roles.features,
            classes,
            centre.tolist(),
            weights.tolist(),
            intercepts.tolist(),
        )
