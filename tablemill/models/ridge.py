"""Ridge regression with one weight per value of categorical features of unbounded cardinality.

Let ``X`` hold the intercept and the few numeric features, and ``Z`` the sparse one-hot columns of the categories. The
small dense block ``A = X'X + penalty`` is inverted on the driver. With ``B = Z'X``, that leaves the system

    (Z'Z + penalty - B A^-1 B') w = Z'y - B A^-1 X'y

which is solved by conjugate gradients without materializing its matrix. The solver's vectors are columns of a table
with one row per slot (category value), and multiplying by ``Z'Z`` is a join to the distinct slot combinations followed
by a sum. The recurrences follow Chronopoulos and Gear (1989), so all dot products are computed in the pass that
checkpoints the table. Only the dot products are collected. A broadcast would go through the driver in every iteration,
so it is used only for low-cardinality categories.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import ConfigError, FitError
from tablemill.execution import (
    Materialized,
    checkpoint,
    parallel_map,
    materialize,
    union_all,
)
from tablemill.functions.numeric import finite, weighted_sum
from tablemill.models.base import ResumableFits, IterativeModel, IterativeLearner, Roles
from tablemill.models.linear import LinearModel, solve_scaled
from tablemill.operators.metrics import PREDICTION
from tablemill.primitives.lookup import find_hot_keys, lookup_join, salted_lookup_join
from tablemill.primitives.moments import compute_scatter

_BYTES_PER_WEIGHT = 16
_MAX_BROADCAST_SLOTS = 1 << 16

WeightJoinFn = Callable[[DataFrame, Materialized], DataFrame]


def _lookup_weights(rows: DataFrame, weights: Materialized) -> DataFrame:
    return lookup_join(rows, weights, ["_slot"])


def _with_category_weights(
    rows: DataFrame, join_fns: Mapping[str, WeightJoinFn], weights: Materialized
) -> DataFrame:
    """Add each ``<category>_weight`` from a lookup table of ``_slot`` and ``_weight``, using 0 for unmatched rows."""
    for name, join_fn in join_fns.items():
        joined_df = join_fn(rows.withColumn("_slot", F.col(name)), weights)
        rows = joined_df.withColumn(
            f"{name}_weight", F.coalesce("_weight", F.lit(0.0))
        ).drop("_slot", "_weight")
    return rows


def _sum_category_weights(categories: Sequence[str]) -> Column:
    return sum((F.col(f"{name}_weight") for name in categories), F.lit(0.0))


@dataclass(frozen=True)
class RidgeModel(IterativeModel):
    """Predicts the linear score plus the category weights, output as ``<category>_weight`` (0 for unseen values)."""

    linear: LinearModel
    categories: Sequence[str]
    weights: Materialized

    def predict(self, rows: DataFrame) -> DataFrame:
        weighted_df = _with_category_weights(
            rows, dict.fromkeys(self.categories, _lookup_weights), self.weights
        )
        return weighted_df.withColumn(
            PREDICTION, self.linear.score() + _sum_category_weights(self.categories)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        slots_df = self.weights.rows.selectExpr(
            "'slot' AS field_name", "string(_slot) AS item", "_weight AS state_value"
        )
        return union_all(
            [self.linear.describe(spark), slots_df, super().describe(spark)]
        )


@dataclass(frozen=True)
class RidgeRegressor(IterativeLearner):
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights, excluding the intercept.

    The fit converges once every category weight is guaranteed to be within ``tolerance`` of the optimum. If the label's
    standard deviation is between 0 and 1, the tolerance is scaled by it.
    """

    penalty: float = 1.0
    max_iterations: int = 500
    tolerance: float = 1e-5

    takes_categories = True

    def __post_init__(self) -> None:
        if not self.penalty > 0:
            raise ConfigError("ridge regression needs a penalty above 0")

    def begin(
        self, learners: Sequence[RidgeRegressor], train: DataFrame, roles: Roles
    ) -> ResumableFits:
        design = _DesignMatrix(roles.usable(train), roles)
        return _RidgeFits(
            train.sparkSession,
            [_ConjugateGradientSolver(design, learner) for learner in learners],
        )


class _DesignMatrix:
    """Sufficient statistics of the training data, with features and label centred. Reusable across penalties.

    ``slots`` has a row of ``B`` for each ``_slot``, in the columns ``terms``, and its entry of ``Z'y`` as ``target``.
    """

    def __init__(self, usable_df: DataFrame, roles: Roles):
        self.roles = roles
        self.spread = compute_scatter(usable_df, [*roles.features, roles.label])
        if self.spread is None:
            raise FitError("there are no usable training rows")
        self.terms = ["n_rows", *(f"sum_{i}" for i in range(len(roles.features)))]
        self._sides = [f"category_{i}" for i in range(len(roles.categories))]
        centred = [
            finite(name) - mean
            for name, mean in zip(
                [*roles.features, roles.label], self.spread.mean.tolist()
            )
        ]
        centred_df = usable_df.select(*roles.categories, F.lit(1.0), *centred).toDF(
            *self._sides, *self.terms, "target"
        )
        sum_exprs = [F.sum(name).alias(name) for name in (*self.terms, "target")]
        self._combinations = checkpoint(centred_df.groupBy(self._sides).agg(*sum_exprs))
        self.slots = materialize(self._by_slot(self._combinations).agg(*sum_exprs))
        self._joins = {
            category_col: self._repeated_join(category_col)
            for category_col in self._sides
        }

    def as_weights(self, vectors_df: DataFrame, column: str) -> Materialized:
        weights_df = vectors_df.select("_slot", F.col(column).alias("_weight"))
        return Materialized(
            weights_df, self.slots.count, self.slots.count * _BYTES_PER_WEIGHT
        )

    def overlap(self, vectors_df: DataFrame, column: str) -> DataFrame:
        """Add ``Z'Z`` times the vector in ``column`` as ``overlap``. Map-side aggregation limits skew from hot slots."""
        weighted_df = _with_category_weights(
            self._combinations, self._joins, self.as_weights(vectors_df, column)
        )
        products_df = self._by_slot(weighted_df).agg(
            F.sum(F.col("n_rows") * _sum_category_weights(self._sides)).alias("overlap")
        )
        return vectors_df.join(products_df.hint("merge"), "_slot")

    def _repeated_join(self, category_col: str) -> WeightJoinFn:
        """Build the function that joins one category to the weights in its slot range, reused in every iteration."""
        keys_df = self._combinations.select(F.col(category_col).alias("_slot"))
        min_slot, max_slot = (
            keys_df.select(F.col("_slot").cast("bigint"))
            .agg(F.min("_slot"), F.max("_slot"))
            .fillna(0)
            .first()
        )
        in_range = F.col("_slot").between(min_slot, max_slot)
        max_rows = min(max_slot - min_slot + 1, self.slots.count)
        hot_keys = (
            find_hot_keys(keys_df, ["_slot"])
            if max_rows > _MAX_BROADCAST_SLOTS
            else None
        )

        def join_weights(rows: DataFrame, weights: Materialized) -> DataFrame:
            lookup = Materialized(
                weights.rows.where(in_range), max_rows, max_rows * _BYTES_PER_WEIGHT
            )
            return (
                _lookup_weights(rows, lookup)
                if hot_keys is None
                else salted_lookup_join(rows, lookup.rows, ["_slot"], hot_keys)
            )

        return join_weights

    def _by_slot(self, combinations_df: DataFrame) -> GroupedData:
        slots = F.explode(F.array(self._sides).cast("array<bigint>"))
        return (
            combinations_df.withColumn("_slot", slots)
            .dropna(subset="_slot")
            .groupBy("_slot")
        )


class _ConjugateGradientSolver:
    """Conjugate gradient solver for one penalty, preconditioned by the diagonal of ``Z'Z + penalty``.

    Its vector columns are ``weight`` (current solution), ``residual``, ``hint`` (preconditioned residual),
    ``direction`` (last search direction) and ``image`` (the system matrix times that direction).
    """

    def __init__(self, design: _DesignMatrix, learner: RidgeRegressor):
        self.design = design
        self.learner = learner
        self.iterations = 0
        scatter, terms = design.spread, design.terms
        self._small_block = np.diag(
            [scatter.count] + [learner.penalty] * (len(terms) - 1)
        ).astype(float)
        self._small_block[1:, 1:] += scatter.matrix[:-1, :-1]
        self._small_target = np.append(0.0, scatter.matrix[:-1, -1])
        label_stddev = math.sqrt(max(scatter.matrix[-1, -1], 0) / scatter.count)
        # Every eigenvalue of the system is at least the penalty, so this residual norm bounds each weight's error.
        self._short_enough = (
            learner.penalty * learner.tolerance * min(1, label_stddev or 1)
        )

        self._stride, self._last_progress = 1.0, math.inf
        self._dots = {"squared_residual": 0.0, "weight": [0.0] * len(terms)}
        zero_vectors = dict.fromkeys(("weight", "direction", "image"), F.lit(0.0))
        residual = F.col("target") - weighted_sum(
            terms, self._solve_small(self._small_target)
        )
        self._vectors = design.slots.rows.withColumns(
            {**zero_vectors, "residual": residual}
        )
        if design.slots.count:
            self._measure(self._vectors)

    @property
    def converged(self) -> bool:
        return self._dots["squared_residual"] <= self._short_enough**2

    def run(self, iteration_limit: float) -> None:
        while not self.converged and self.iterations < min(
            iteration_limit, self.learner.max_iterations
        ):
            self._step()

    def model(self) -> RidgeModel:
        roles = self.design.roles
        scatter = self.design.spread
        offset, *weights = self._solve_small(
            self._small_target - self._dots["weight"]
        ).tolist()
        intercept = float(scatter.mean[-1] + offset - scatter.mean[:-1] @ weights)
        linear = LinearModel(roles.features, weights, intercept, scatter.count)
        slot_weights = self.design.as_weights(self._vectors, "weight")
        return RidgeModel(
            self.iterations, self.converged, linear, roles.categories, slot_weights
        )

    def _step(self) -> None:
        dot_products = self._dots
        dense_coeffs = self._solve_small(np.array(dot_products["hint"]))
        beta = dot_products["progress"] / self._last_progress
        curvature = (
            dot_products["curvature"]
            - dense_coeffs @ dot_products["hint"]
            - beta * dot_products["progress"] / self._stride
        )
        self._stride, self._last_progress = (
            float(dot_products["progress"] / curvature),
            dot_products["progress"],
        )
        direction_updates = {
            "direction": F.col("hint") + beta * F.col("direction"),
            "image": F.col("product")
            - weighted_sum(self.design.terms, dense_coeffs)
            + beta * F.col("image"),
        }
        solution_updates = {
            "weight": F.col("weight") + self._stride * F.col("direction"),
            "residual": F.col("residual") - self._stride * F.col("image"),
        }
        self._measure(
            self._vectors.withColumns(direction_updates).withColumns(solution_updates)
        )
        self.iterations += 1

    def _measure(self, vectors_df: DataFrame) -> None:
        """Recompute the preconditioned residual and its product with ``Z'Z + penalty``, then checkpoint the vectors.

        All dot products are collected as observed metrics in the same pass.
        """
        penalty = self.learner.penalty
        preconditioned_residual = F.col("hint")
        preconditioned_df = vectors_df.withColumn(
            "hint", F.col("residual") / (F.col("n_rows") + penalty)
        )
        product_df = self.design.overlap(preconditioned_df, "hint").withColumn(
            "product", F.col("overlap") + penalty * preconditioned_residual
        )
        dot_exprs = [
            "sum(residual * residual) AS squared_residual",
            "sum(residual * hint) AS progress",
        ]
        dot_exprs.append("sum(product * hint) AS curvature")
        for vector_col in ("hint", "weight"):
            sums_sql = ", ".join(
                f"sum({term} * {vector_col})" for term in self.design.terms
            )
            dot_exprs.append(f"array({sums_sql}) AS {vector_col}")
        observation = Observation()
        self._vectors = checkpoint(
            product_df.drop("overlap").observe(observation, *map(F.expr, dot_exprs))
        )
        self._dots = observation.get

    def _solve_small(self, rhs: np.ndarray) -> np.ndarray:
        return solve_scaled(self._small_block, rhs)


@dataclass(frozen=True)
class _RidgeFits(ResumableFits):
    spark: SparkSession
    solvers: Sequence[_ConjugateGradientSolver]

    def advance(self, indices: Sequence[int], iterations: float = math.inf) -> None:
        parallel_map(
            self.spark, lambda index: self.solvers[index].run(iterations), indices
        )

    def model(self, index: int) -> RidgeModel:
        return self.solvers[index].model()
