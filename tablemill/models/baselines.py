"""Null models that ignore the features and provide a baseline score for other models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.functions.numeric import all_finite
from tablemill.models.base import Learner, Model, Roles
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.preparation import build_state_table
from tablemill.operators.splitting import FOLD
from tablemill.primitives.counts import compute_modes
from tablemill.primitives.moments import summarize


@dataclass(frozen=True)
class ConstantModel(Model):
    """Predicts a constant for every row. ``statistic`` names the label statistic used, such as the mean or mode."""

    label: str
    statistic: str
    value: Any
    sql_type: str

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, F.lit(self.value).cast(self.sql_type))

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_state_table(spark, [(self.label, self.statistic, self.value)])


def _validate_model(model: ConstantModel, allow_empty: bool) -> ConstantModel:
    if model.value is None and not allow_empty:
        raise FitError(f"no training row has a value for {model.label}")
    return model


@dataclass(frozen=True)
class NullClassifier(Learner):
    """Predicts the most frequent training label, breaking ties by the smallest value.

    If there are no labels, fitting raises ``FitError``, or returns a model that predicts null if ``allow_empty`` is set.
    """

    allow_empty: bool = False

    def fit(self, train: DataFrame, roles: Roles) -> ConstantModel:
        mode = compute_modes(train, [roles.label])[roles.label]
        return _validate_model(
            ConstantModel(roles.label, "mode", mode, roles.label_type(train)),
            self.allow_empty,
        )


@dataclass(frozen=True)
class NullRegressor(Learner):
    """Predicts the mean training label. See :class:`NullClassifier` for ``allow_empty``."""

    allow_empty: bool = False

    def fit(self, train: DataFrame, roles: Roles) -> ConstantModel:
        mean = summarize(train, [roles.label])[roles.label].mean
        return _validate_model(
            ConstantModel(roles.label, "mean", mean, "double"), self.allow_empty
        )


def cross_validate_null_classifier(
    df: DataFrame, label: str, n_folds: int
) -> DataFrame:
    """Return ``n_train``, ``n_test``, the out-of-fold ``prediction`` and ``accuracy`` for each non-empty ``fold``.

    A label's training count is its total count minus its count in the fold, so all folds need only one scan.
    """
    fold_counts = F.array([F.count_if(F.col(FOLD) == fold) for fold in range(n_folds)])
    counts_df = (
        df.dropna(subset=label)
        .groupBy(label)
        .agg(F.count("*").alias("total"), fold_counts.alias("counts"))
    )
    exploded_df = counts_df.select(
        label, "total", F.posexplode("counts").alias(FOLD, "tested")
    )
    test_count = F.col("tested")
    train_count = F.col("total") - test_count
    candidate = F.struct(
        (-train_count).alias("rarity"),
        F.col(label).alias(PREDICTION),
        test_count.alias("hits"),
    )
    totals_df = exploded_df.groupBy(FOLD).agg(
        F.sum(train_count).alias("n_train"),
        F.sum(test_count).alias("n_test"),
        F.min(F.when(train_count > 0, candidate)).alias("best"),
    )
    accuracy = F.try_divide("best.hits", "n_test").alias("accuracy")
    return totals_df.where(F.col("n_test") > 0).select(
        FOLD, "n_train", "n_test", f"best.{PREDICTION}", accuracy
    )


def cross_validate_null_regressor(df: DataFrame, label: str) -> DataFrame:
    """Return ``n_train``, ``n_test``, the out-of-fold ``prediction`` and ``mse`` for each non-empty ``fold``.

    The MSE of a constant prediction is the fold's variance plus the squared difference from the fold's mean, so all
    folds need only one scan.
    """
    moments_df = (
        df.where(all_finite([label]))
        .groupBy(FOLD)
        .agg(
            F.count("*").alias("n_test"),
            F.avg(label).alias("mean"),
            F.var_pop(label).alias("variance"),
        )
    )
    preceding = Window.orderBy(FOLD).rowsBetween(Window.unboundedPreceding, -1)
    following = Window.orderBy(FOLD).rowsBetween(1, Window.unboundedFollowing)

    def sum_over_other_folds(value: Column) -> Column:
        return sum(
            F.coalesce(F.sum(value).over(window), F.lit(0))
            for window in (preceding, following)
        )

    n_test, mean = F.col("n_test"), F.col("mean")
    n_train = sum_over_other_folds(n_test)
    prediction = F.try_divide(sum_over_other_folds(n_test * mean), n_train)
    mse = F.col("variance") + F.pow(mean - prediction, 2)
    return moments_df.select(
        FOLD,
        n_train.alias("n_train"),
        n_test,
        prediction.alias(PREDICTION),
        mse.alias("mse"),
    )
