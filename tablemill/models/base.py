"""Base classes and shared types for learners and models."""

from __future__ import annotations

import dataclasses
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.execution import collect_at_most, parallel_map, union_all
from tablemill.functions.categorical import level_at, literal_array
from tablemill.functions.numeric import all_finite
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.preparation import build_state_table
from tablemill.operators.splitting import Holdouts
from tablemill.primitives.moments import MAX_CLASSES
from tablemill.sources.artifacts import Savable
from tablemill.sources.catalog import validate_choice

SETTING = "setting_no"
CONFIDENCE = "confidence"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Roles(Savable):
    """The preprocessed columns a learner uses. ``key`` is the tie-breaker for equally ranked rows.

    ``categories`` holds the slots from :mod:`tablemill.operators.sparse`, for learners that support sparse features.
    """

    features: Sequence[str]
    label: str
    key: str | None = None
    categories: Sequence[str] = ()

    def usable(self, train: DataFrame) -> DataFrame:
        """Filter to rows with a valid label and a finite value for every feature."""
        is_float_label = self.label_type(train) in ("float", "double")
        has_label = (
            all_finite([self.label])
            if is_float_label
            else F.col(self.label).isNotNull()
        )
        return train.where(has_label & all_finite(self.features))

    def label_type(self, train: DataFrame) -> str:
        return train.schema[self.label].dataType.simpleString()


class Model(ABC, Savable):
    """Base class for fitted models. Subclasses only need to be dataclasses to support saving and loading."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, null where a feature is missing. The label column is not required."""

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a table; see :func:`~tablemill.operators.preparation.build_state_table`."""
        return build_state_table(spark, [])


class Learner(ABC):
    """Base class for training algorithms. Subclasses are dataclasses whose fields are the hyperparameters."""

    takes_categories = False

    @abstractmethod
    def fit(self, train: DataFrame, roles: Roles) -> Model:
        """Fit a model on the usable training rows."""

    @property
    def uses_validation(self) -> bool:
        """Whether :meth:`refine` uses a validation set rather than being a no-op."""
        return False

    def refine(self, model: Model, validation: DataFrame, roles: Roles) -> Model:
        """Adjust a fitted model using held-out validation data, for example by pruning."""
        return model

    def with_setting(self, overrides: Mapping[str, Any]) -> Learner:
        """Return a copy of this learner with the given hyperparameters overridden."""
        for name in overrides:
            validate_choice(
                name,
                (field.name for field in dataclasses.fields(self)),
                "hyperparameter",
            )
        return dataclasses.replace(self, **overrides)

    def fit_grid(
        self, param_grid: Sequence[Mapping[str, Any]], train: DataFrame, roles: Roles
    ) -> list[Model]:
        """Fit one model per hyperparameter setting. Override this to share computation across fits."""
        learners = [self.with_setting(params) for params in param_grid]
        return parallel_map(
            train.sparkSession, lambda learner: learner.fit(train, roles), learners
        )

    def predict_grid(self, models: Sequence[Model], df: DataFrame) -> DataFrame:
        """Score every row with each model from :meth:`fit_grid`, adding ``setting_no`` and ``prediction``."""
        return union_all(
            model.predict(df).withColumn(SETTING, F.lit(i))
            for i, model in enumerate(models)
        )


class MultiHoldoutLearner(Learner):
    """A learner that can fit multiple holdout splits in the same number of scans as a single fit."""

    @abstractmethod
    def fit_and_predict_each(
        self, df: DataFrame, roles: Roles, holdouts: Holdouts
    ) -> DataFrame:
        """Fit on each split's training rows and add ``prediction`` to its held-out rows."""


@dataclass(frozen=True)
class IterativeModel(Model):
    """A model that records its number of training iterations and whether it converged."""

    iterations: int
    converged: bool

    def describe(self, spark: SparkSession) -> DataFrame:
        return build_state_table(
            spark,
            [
                ("fit", "iterations", self.iterations),
                ("fit", "converged", self.converged),
            ],
        )


class ResumableFits(ABC):
    """In-progress fits of several hyperparameter settings on the same data. Each can be paused and resumed."""

    @abstractmethod
    def advance(self, indices: Sequence[int], iterations: float = math.inf) -> None:
        """Resume the given fits until each finishes or reaches ``iterations`` total iterations."""

    @abstractmethod
    def model(self, index: int) -> IterativeModel:
        """Return the current model for the fit at ``index``."""


class IterativeLearner(Learner):
    """A learner that optimises iteratively, which lets tuning stop unpromising settings early."""

    @abstractmethod
    def begin(
        self, learners: Sequence[IterativeLearner], train: DataFrame, roles: Roles
    ) -> ResumableFits:
        """Initialise one fit per learner variant. Fits are identified by their index in ``learners``."""

    def fit(self, train: DataFrame, roles: Roles) -> IterativeModel:
        return self.fit_grid([{}], train, roles)[0]

    def fit_grid(
        self, param_grid: Sequence[Mapping[str, Any]], train: DataFrame, roles: Roles
    ) -> list[IterativeModel]:
        learners = [self.with_setting(params) for params in param_grid]
        fits = self.begin(learners, train, roles)
        fits.advance(range(len(learners)))
        models = [fits.model(i) for i in range(len(learners))]
        for learner, model in zip(learners, models):
            level = logging.INFO if model.converged else logging.WARNING
            _log.log(
                level,
                "%s after %d passes: converged=%s",
                learner,
                model.iterations,
                model.converged,
            )
        return models


@dataclass(frozen=True)
class ClassLabels(Savable):
    """The distinct label values, in tie-breaking order."""

    values: Sequence[Any]
    sql_type: str

    @classmethod
    def found_in(cls, train: DataFrame, roles: Roles) -> ClassLabels:
        """Collect the distinct labels in ascending order. Raises ``FitError`` if there are none."""
        label_rows = collect_at_most(
            train.select(roles.label).distinct(), MAX_CLASSES, "classes"
        )
        if not label_rows:
            raise FitError("there are no usable training rows")
        return cls(sorted(row[0] for row in label_rows), roles.label_type(train))

    def position_of(self, label: Column) -> Column:
        """Return the zero-based class index of a label, or -1 for an unknown label."""
        return (
            F.array_position(literal_array(self.values, self.sql_type), label) - 1
        ).cast("int")

    def at(self, index: Column) -> Column:
        return level_at(index, self.values, self.sql_type)

    def most_probable(
        self, df: DataFrame, log_odds: Sequence[Column], features: Sequence[str]
    ) -> DataFrame:
        """Add the highest-scoring class as ``prediction`` and its softmax probability as ``confidence``."""
        scores = F.col("_scores")
        max_score = F.array_max(scores)
        exp_sum = sum(F.exp(scores[i] - max_score) for i in range(len(log_odds)))
        outputs = {
            PREDICTION: self.at((F.array_position(scores, max_score) - 1).cast("int")),
            CONFIDENCE: 1 / exp_sum,
        }
        scored_df = df.withColumn(
            "_scores", F.when(all_finite(features), F.array(*log_odds))
        )
        return scored_df.withColumns(outputs).drop("_scores")
