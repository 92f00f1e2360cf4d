"""Model training plans and trained model artifacts."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.functions.numeric import count_missing
from tablemill.models.base import IterativeLearner, Learner, Model, Roles
from tablemill.operators.domains import DropViolations
from tablemill.operators.metrics import PREDICTION, Metric
from tablemill.operators.preparation import FittedPreparation, Preparation
from tablemill.operators.splitting import SPLITS
from tablemill.sources.artifacts import Savable
from tablemill.sources.catalog import Field


@dataclass(frozen=True)
class TrainedModel(Savable):
    """A config, fitted preparation pipeline and fitted model, saved as one artifact to keep them in sync."""

    config: Mapping[str, Any]
    roles: Roles
    preparation: FittedPreparation
    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        """Apply the fitted preparation to raw rows and add ``prediction``, without refitting or dropping rows."""
        return self.model.predict(self.preparation.transform(df))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return all fitted state as ``component, field_name, item, state_value, state_text``."""
        model_state_df = self.model.describe(spark).withColumn(
            "component", F.lit("model")
        )
        return self.preparation.describe(spark).unionByName(model_state_df)


@dataclass(frozen=True)
class SuccessiveHalving:
    """Run all candidates for ``iterations``, then give the best ``1 / factor`` of them ``factor`` times the budget."""

    iterations: int = 3
    factor: int = 2

    def __post_init__(self) -> None:
        if self.iterations < 1 or self.factor < 2:
            raise ConfigError(
                "halving needs at least one iteration and a factor of at least two"
            )


@dataclass(frozen=True)
class ModelPlan:
    """The full specification of a model before training.

    ``grid`` lists candidate hyperparameter values. The first of the ``metrics`` selects the best combination, either
    on the validation split, with successive ``halving`` if set, or by cross-validation over ``folds`` folds of the
    training split. A training run drops rows from every split that are missing a ``required`` value or violate the
    domain of a ``checked`` field. It saves predictions for ``scored_splits`` and the tables listed in ``reports``. If
    ``audited`` is set, it logs the row count after each stage, at the cost of extra scans.
    """

    learner: Learner
    roles: Roles
    metrics: Mapping[str, Metric]
    preparation: Preparation = field(default_factory=Preparation)
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    scored_splits: Sequence[str] = SPLITS
    folds: int | None = None
    required: Sequence[str] = ()
    audited: bool = False
    checked: Sequence[Field] = ()
    reports: Sequence[str] = ()
    halving: SuccessiveHalving | None = None

    def __post_init__(self) -> None:
        if not self.metrics or not all(self.grid.values()):
            raise ConfigError(
                "a model needs a metric, and a value for everything in its grid"
            )
        if self.roles.label in self.roles.features:
            raise ConfigError(f"the label {self.roles.label!r} can't be a feature")
        if self.folds is not None and (self.folds < 2 or self.roles.key is None):
            raise ConfigError(
                "tuning over folds needs at least two, and a key that deals the rows to them"
            )
        if self.folds and any(
            self.learner.with_setting(params).uses_validation
            for params in self.settings()
        ):
            raise ConfigError(
                "a learner that adjusts itself on validation rows can't be tuned over folds"
            )
        if self.halving and (
            self.folds or not isinstance(self.learner, IterativeLearner)
        ):
            raise ConfigError(
                "halving needs a learner that iterates, and the validation split rather than folds"
            )

    @property
    def scored_columns(self) -> list[str]:
        """The columns required to compute the metrics."""
        extra_cols = (name for metric in self.metrics.values() for name in metric.reads)
        return list(dict.fromkeys([self.roles.label, PREDICTION, *extra_cols]))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the raw rows that have all required values and pass the domain checks."""
        if (is_valid := DropViolations(self.checked).keeps(df)) is not None:
            df = df.where(is_valid)
        return df.where(count_missing(df, self.required) == 0) if self.required else df

    def describe(self) -> str:
        """Return a string representation that is identical for equal plans across sessions."""
        return repr(replace(self, metrics=dict.fromkeys(self.metrics)))

    def settings(self) -> list[dict[str, Any]]:
        """Return every hyperparameter combination in the grid, with the last parameter varying fastest."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]

    def trained(
        self,
        preparation: FittedPreparation,
        model: Model,
        params: Mapping[str, Any] | None = None,
    ) -> TrainedModel:
        learner = self.learner.with_setting(params or {})
        config = {
            "learner": repr(learner),
            "setting": params or {},
            "metrics": list(self.metrics),
        }
        return TrainedModel(config, self.roles, preparation, model)

    def fit(self, train_df: DataFrame) -> TrainedModel:
        """Fit the preparation and then the learner on raw training rows, without tuning or refinement."""
        preparation, prepared_df = self.preparation.fit_transform(train_df)
        return self.trained(preparation, self.learner.fit(prepared_df, self.roles))
