"""Binary and multinomial logistic regression using Newton's method.

Tabular data has few features, so a pass can aggregate the full Hessian, one block per pair of classes, almost as
cheaply as the gradient. The solver then converges in about ten passes, regardless of feature scaling. MLlib's L-BFGS
needs more passes, and on unscaled features with outliers it stops short of the optimum. The settings in a
hyperparameter grid share the same passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import ConfigError, FitError
from tablemill.execution import checkpoint, union_all
from tablemill.functions.categorical import literal_array
from tablemill.models.base import (
    CONFIDENCE,
    ClassLabels,
    ResumableFits,
    IterativeModel,
    IterativeLearner,
    Roles,
)
from tablemill.models.linear import LinearModel, solve_scaled
from tablemill.operators.metrics import PREDICTION, PROBABILITIES
from tablemill.primitives.sums import MAX_SUMS, sum_over_batches

LOG_ODDS = "log_odds"
_LOSS_TOLERANCE = 1e-12


def _build_probability_map(
    classes: ClassLabels, probabilities: Sequence[Column]
) -> Column:
    by_class = F.map_from_arrays(
        literal_array(classes.values, classes.sql_type), F.array(*probabilities)
    )
    return F.when(F.col(PREDICTION).isNotNull(), by_class)


@dataclass(frozen=True)
class LogisticModel(IterativeModel):
    """Binary model that adds the ``log_odds`` and ``probability`` of the second class, predicting it above 0.5.

    ``probabilities`` maps each class to its probability.
    """

    log_odds: LinearModel
    classes: ClassLabels

    def predict(self, rows: DataFrame) -> DataFrame:
        scored_df = rows.withColumn(LOG_ODDS, self.log_odds.score())
        probability = F.col("probability")
        scored_df = scored_df.withColumn(
            "probability", 1 / (1 + F.exp(-F.col(LOG_ODDS)))
        )
        scored_df = scored_df.withColumn(
            PREDICTION, self.classes.at((probability > 0.5).cast("int"))
        )
        return scored_df.withColumn(
            PROBABILITIES,
            _build_probability_map(
                self.classes, [1 / (1 + F.exp(LOG_ODDS)), probability]
            ),
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        return self.log_odds.describe(spark).union(super().describe(spark))


@dataclass(frozen=True)
class SoftmaxModel(IterativeModel):
    """Computes one linear score per class. Adds per-class ``probabilities`` and their maximum as ``confidence``."""

    scores: Sequence[LinearModel]
    classes: ClassLabels

    def predict(self, rows: DataFrame) -> DataFrame:
        scores = {
            f"_score_{i}": class_model.score()
            for i, class_model in enumerate(self.scores)
        }
        scored_df = self.classes.most_probable(
            rows.withColumns(scores), list(map(F.col, scores)), self.scores[0].features
        )
        probs = [
            F.exp(F.col(name) - F.col("_best")) * F.col(CONFIDENCE) for name in scores
        ]
        with_max_df = scored_df.withColumn("_best", F.greatest(*scores))
        return with_max_df.withColumn(
            PROBABILITIES, _build_probability_map(self.classes, probs)
        ).drop("_best", *scores)

    def describe(self, spark: SparkSession) -> DataFrame:
        tables = [
            class_model.describe(spark).withColumn(
                "item", F.lit(f"coefficient:{label}")
            )
            for label, class_model in zip(self.classes.values, self.scores)
        ]
        return union_all([*tables, super().describe(spark)])


@dataclass(frozen=True)
class LogisticClassifier(IterativeLearner):
    """Logistic regression: binary for two classes, multinomial for more classes or when ``softmax`` is set.

    Minimises the mean negative log-likelihood plus ``penalty`` times the sum of squared weights (L2 regularisation).
    Features are not standardised and intercepts are not penalised. The fit converges when the next step's predicted
    decrease in the objective is less than ``tolerance``.
    """

    penalty: float = 0.005
    max_iterations: int = 200
    tolerance: float = 1e-16
    softmax: bool = False

    def __post_init__(self) -> None:
        if self.penalty < 0:
            raise ConfigError("a penalty can't be negative")

    def begin(
        self, learners: Sequence[LogisticClassifier], train: DataFrame, roles: Roles
    ) -> ResumableFits:
        return _NewtonFits(learners, train, roles)


class _Objective(NamedTuple):
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


class _NewtonSolver:
    """Damped Newton solver for one hyperparameter setting, with one row of intercept and weights per class.

    Adding the same vector to every row leaves the probabilities unchanged, so the first intercept is fixed at 0. For a
    binary model, the entire first row is fixed at 0.
    """

    def __init__(self, learner: LogisticClassifier, n_classes: int, n_features: int):
        self.learner = learner
        self.iterations = 0
        self.converged = False
        self.is_hyperplane = n_classes == 2 and not learner.softmax
        self.best = np.zeros((n_classes, 1 + n_features))
        self._best_loss = math.inf
        self._step = np.zeros_like(self.best)
        self._ridge = np.tile([0.0] + [2 * learner.penalty] * n_features, n_classes)
        self._free = slice(1 + n_features if self.is_hyperplane else 1, None)

    def goes_on(self, iteration_limit: float) -> bool:
        return not self.converged and self.iterations < min(
            iteration_limit, self.learner.max_iterations
        )

    @property
    def trial(self) -> np.ndarray:
        return self.best + self._step

    def take(self, objective: _Objective) -> None:
        """Accept :attr:`trial` and compute the next step if the loss is no worse; otherwise halve the step."""
        self.iterations += 1
        penalty_grad = self._ridge * self.trial.ravel()
        free = self._free
        loss = objective.loss + penalty_grad @ self.trial.ravel() / 2
        gradient = objective.slope + penalty_grad
        if not loss <= self._best_loss + _LOSS_TOLERANCE:
            self._step /= 2
            return
        self.best, self._best_loss = self.trial, loss
        self._step.flat[free] = -solve_scaled(
            (objective.curvature + np.diag(self._ridge))[free, free], gradient[free]
        )
        if -gradient @ self._step.ravel() / 2 < self.learner.tolerance:
            self.best, self.converged = self.trial, True


class _NewtonFits(ResumableFits):
    """Runs Newton solvers on deduplicated rows weighted by count, since encoded data has many duplicates."""

    def __init__(
        self, learners: Sequence[LogisticClassifier], train: DataFrame, roles: Roles
    ):
        grouped = roles.usable(train).groupBy(*roles.features, roles.label)
        distinct_df = checkpoint(grouped.agg(F.count("*").alias("_weight")))
        self._features = roles.features
        self._classes = ClassLabels.found_in(distinct_df, roles)
        if len(self._classes.values) < 2:
            raise FitError(
                "a logistic model needs at least two classes, but training has one"
            )
        class_index = self._classes.position_of(F.col(roles.label))
        self._examples = distinct_df.select(
            "_weight", class_index.alias("_class"), F.lit(1), *roles.features
        )
        self._descents = [
            _NewtonSolver(learner, len(self._classes.values), len(roles.features))
            for learner in learners
        ]

    def advance(self, indices: Sequence[int], iterations: float = math.inf) -> None:
        fits_per_pass = max(1, MAX_SUMS // (1 + self._descents[0].best.size) ** 2)
        while active := [
            self._descents[i] for i in indices if self._descents[i].goes_on(iterations)
        ][:fits_per_pass]:
            trials = np.array([solver.trial for solver in active])
            first_moving = int(all(solver.is_hyperplane for solver in active))
            for solver, objective in zip(
                active, _mean_log_losses(self._examples, trials, first_moving)
            ):
                solver.take(objective)

    def model(self, index: int) -> LogisticModel | SoftmaxModel:
        solver = self._descents[index]
        class_models = [
            LinearModel(self._features, weights, intercept)
            for intercept, *weights in solver.best.tolist()
        ]
        if solver.is_hyperplane:
            return LogisticModel(
                solver.iterations, solver.converged, class_models[1], self._classes
            )
        return SoftmaxModel(
            solver.iterations, solver.converged, class_models, self._classes
        )


def _mean_log_losses(
    examples: DataFrame, trials: np.ndarray, first_moving: int
) -> list[_Objective]:
    """Compute each trial's mean log loss, gradient and Hessian in one pass over (weight, class, inputs) rows.

    The Hessian omits classes before index ``first_moving``, whose coefficients are fixed.
    """
    n_classes, n_inputs = trials.shape[1:]
    n_params = n_classes * n_inputs

    def compute_trial_sums(
        trial: np.ndarray, weight: np.ndarray, one_hot: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        scores = trial @ inputs
        scores -= scores.max(axis=0)
        log_probs = scores - np.logaddexp.reduce(scores)
        # expm1 preserves the precision of 1 - p when p is close to 1.
        probs = np.exp(log_probs)
        complements = -np.expm1(log_probs)
        hessian = np.zeros((n_classes, n_inputs, n_classes, n_inputs))
        for i, j in combinations_with_replacement(range(first_moving, n_classes), 2):
            hessian_weight = (
                weight * probs[i] * (complements[i] if i == j else -probs[j])
            )
            hessian[i, :, j] = hessian[j, :, i] = (inputs * hessian_weight) @ inputs.T
        grad = (weight * np.where(one_hot, -complements, probs)) @ inputs.T
        return np.hstack(
            [
                weight.sum(),
                -weight @ log_probs.sum(axis=0, where=one_hot),
                grad.ravel(),
                hessian.ravel(),
            ]
        )

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        columns = np.array(batch.columns, dtype=float)
        one_hot = np.arange(n_classes)[:, None] == columns[1]
        return np.array(
            [
                compute_trial_sums(trial, columns[0], one_hot, columns[2:])
                for trial in trials
            ]
        )

    totals = sum_over_batches(
        examples, compute_batch_sums, (len(trials), 2 + n_params + n_params * n_params)
    )
    means = totals[:, 1:] / totals[:, :1]
    return [
        _Objective(
            row[0],
            row[1 : 1 + n_params],
            row[1 + n_params :].reshape(n_params, n_params),
        )
        for row in means
    ]
