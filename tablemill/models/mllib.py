"""Adapter that wraps any MLlib classifier or regressor as a learner."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.functions.numeric import all_finite, feature_vector
from tablemill.models.base import ClassLabels, Learner, Model, Roles
from tablemill.operators.metrics import PREDICTION

_OUTPUT_PARAMS = ("rawPredictionCol", "probabilityCol")


def to_mllib_examples(
    valid_df: DataFrame, roles: Roles, classes: ClassLabels | None
) -> DataFrame:
    """Convert valid rows to MLlib format: a ``_features`` vector and a ``label``, with classes indexed from 0."""
    label = classes.position_of(F.col(roles.label)) if classes else F.col(roles.label)
    vector = array_to_vector(feature_vector(roles.features))
    return valid_df.select(
        vector.alias("_features"), label.cast("double").alias("label")
    )


@dataclass(frozen=True)
class MllibModel(Model):
    features: Sequence[str]
    classes: ClassLabels | None
    fitted: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        # MLlib fails on missing features, so score those rows as zero vectors and then set their predictions to null.
        vector = F.coalesce(
            feature_vector(self.features),
            F.array_repeat(F.lit(0.0), len(self.features)),
        )
        scored_df = self.fitted.transform(
            df.drop(PREDICTION).withColumn("_features", array_to_vector(vector))
        )
        prediction = (
            self.classes.at(F.col(PREDICTION).cast("int"))
            if self.classes
            else F.col(PREDICTION)
        )
        return scored_df.withColumn(
            PREDICTION, F.when(all_finite(self.features), prediction)
        ).drop("_features")


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Wraps an MLlib estimator class and its parameters. A tuning grid can reference those parameters by name."""

    estimator: type[Predictor]
    params: Mapping[str, Any] = field(default_factory=dict)

    def fit(self, train: DataFrame, roles: Roles) -> MllibModel:
        valid_df = roles.usable(train)
        if valid_df.isEmpty():
            raise FitError("there are no usable training rows")
        estimator = self.estimator(
            featuresCol="_features", predictionCol=PREDICTION, **self.params
        )
        estimator.setParams(
            **{name: "" for name in _OUTPUT_PARAMS if estimator.hasParam(name)}
        )
        classes = (
            ClassLabels.found_in(valid_df, roles)
            if isinstance(estimator, Classifier)
            else None
        )
        pipeline_model = Pipeline(stages=[estimator]).fit(
            to_mllib_examples(valid_df, roles, classes)
        )
        return MllibModel(roles.features, classes, pipeline_model)

    def with_setting(self, overrides: Mapping[str, Any]) -> MllibLearner:
        return dataclasses.replace(self, params={**self.params, **overrides})
