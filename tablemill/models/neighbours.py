"""Instance-based models whose state is a distributed table of stored training rows."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.execution import Materialized, materialize
from tablemill.models.base import SETTING, Learner, Model, Roles
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.neighbours.condense import condense
from tablemill.operators.neighbours.hamming import HammingSearch, category_point
from tablemill.operators.neighbours.index import (
    BLOCK_ROWS,
    NeighbourIndex,
    build_stored_rows,
)
from tablemill.operators.neighbours.kernels import Rule
from tablemill.operators.neighbours.passes import (
    NEIGHBOURS,
    first_neighbours,
    total_weight,
)
from tablemill.operators.neighbours.typicality import find_most_typical
from tablemill.operators.preparation import build_state_table
from tablemill.primitives.lookup import lookup_join


@dataclass(frozen=True)
class NeighbourModel(Model):
    """Base class for models that predict from the nearest stored rows.

    The output also includes ``neighbour_id`` (ID of the nearest neighbour), ``neighbour_radius`` (distance to the
    farthest neighbour) and ``n_voters`` (neighbour count).
    """

    features: Sequence[str]
    stored: Materialized
    search: Mapping[str, Any]
    block_rows: int

    @property
    def rule(self) -> Rule:
        return Rule(**self.search)

    @cached_property
    def index(self) -> NeighbourIndex:
        return NeighbourIndex(self.stored, self.rule, self.block_rows)

    @abstractmethod
    def conclude(self, neighbours: Column) -> dict[str, Column]:
        """Aggregate a row's neighbours into ``prediction`` and any additional output columns."""

    def predict(self, df: DataFrame) -> DataFrame:
        return self.index.search(df, self.features, self._with_evidence).fillna(
            0, "n_voters"
        )

    def _with_evidence(self, neighbours: Column) -> dict[str, Column]:
        return self.conclude(neighbours) | {
            "neighbour_id": F.get(neighbours["id"], 0),
            "neighbour_radius": F.array_max(neighbours["distance"]),
            "n_voters": total_weight(neighbours),
        }

    def describe(self, spark: SparkSession) -> DataFrame:
        settings = {"n_stored": self.stored.count, **self.search}
        return build_state_table(
            spark, [("search", item, value) for item, value in settings.items()]
        )


@dataclass(frozen=True)
class VotingModel(NeighbourModel):
    """Predicts by majority vote and adds the winning label's ``n_votes``. Ties go to the smallest label."""

    def conclude(self, neighbours: Column) -> dict[str, Column]:
        def vote_sort_key(label: Column) -> Column:
            votes = total_weight(
                F.filter(neighbours, lambda neighbour: neighbour["label"] == label)
            )
            return F.struct((-votes).alias("lag"), label.alias("label"))

        winner = F.array_min(
            F.transform(F.array_distinct(neighbours["label"]), vote_sort_key)
        )
        return {PREDICTION: winner["label"], "n_votes": -winner["lag"]}


@dataclass(frozen=True)
class CategoryVotingModel(VotingModel):
    """Predicts by majority vote of the nearest stored rows by Hamming distance on unencoded features."""

    def predict(self, df: DataFrame) -> DataFrame:
        # Use a struct as the join key so that features are compared null-safely.
        join_key = F.struct(*self.features)
        predictions_df = self.predict_distinct(df.select(*self.features).distinct())
        lookup = materialize(
            predictions_df.withColumn("_pattern", join_key).drop(*self.features)
        )
        return lookup_join(
            df.withColumn("_pattern", join_key), lookup, ["_pattern"]
        ).drop("_pattern")

    def predict_distinct(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but skips the join for input that is already deduplicated on the features."""
        query_df = df.select(
            F.struct(*df.columns).alias("row"),
            category_point(self.features).alias("point"),
        )
        if self.stored.count:
            matches_df = HammingSearch(
                self.stored.rows, self.rule, len(self.features), self.block_rows
            ).run(query_df)
        else:
            matches_df = query_df.withColumn(
                NEIGHBOURS, F.lit(None).cast(self.index.result_type)
            )
        predictions_df = matches_df.select("row.*", NEIGHBOURS).withColumns(
            self._with_evidence(F.col(NEIGHBOURS))
        )
        return predictions_df.drop(NEIGHBOURS).fillna(0, "n_voters")


@dataclass(frozen=True)
class AveragingModel(NeighbourModel):
    """Predicts the neighbours' mean label, weighted by ``exp(-gamma * (d**2 - min(d)**2))`` for distance ``d``."""

    gamma: float = 0.0

    def conclude(self, neighbours: Column) -> dict[str, Column]:
        def accumulate(acc: Column, neighbour: Column) -> Column:
            weight = neighbour["weight"].cast("double")
            if self.gamma:
                weight *= F.exp(
                    -self.gamma
                    * (neighbour["distance"] * neighbour["distance"] - acc["nearest"])
                )
            return build_acc(
                acc["nearest"],
                acc["weights"] + weight,
                acc["labels"] + weight * neighbour["label"],
            )

        def build_acc(
            min_sq_distance: Column, weight_sum: Column, label_sum: Column
        ) -> Column:
            return F.struct(
                min_sq_distance.alias("nearest"),
                weight_sum.alias("weights"),
                label_sum.alias("labels"),
            )

        min_distance = F.array_min(neighbours["distance"])
        initial = build_acc(min_distance * min_distance, F.lit(0.0), F.lit(0.0))
        mean = F.aggregate(
            neighbours,
            initial,
            accumulate,
            lambda acc: F.try_divide(acc["labels"], acc["weights"]),
        )
        return {PREDICTION: mean}


@dataclass(frozen=True)
class NeighbourLearner(Learner):
    """Base class for learners that store training rows. See :class:`Rule` for the search parameters.

    Fitting on an empty training set raises an error, unless ``allow_empty`` is set and the model predicts null instead.
    """

    k: int = 5
    metric: str = "euclidean"
    decimals: int | None = None
    share_ties: bool = False
    slack: float = 0.0
    allow_empty: bool = False
    block_rows: int = BLOCK_ROWS

    @property
    def rule(self) -> Rule:
        return Rule(self.k, self.metric, self.decimals, self.share_ties, self.slack)

    @abstractmethod
    def model_of(self, stored: Materialized, roles: Roles) -> NeighbourModel:
        """Build a model that predicts from the given stored rows."""

    def choose_instances(self, usable_df: DataFrame, roles: Roles) -> DataFrame:
        """Select the training rows to store."""
        return usable_df

    def fit(self, train: DataFrame, roles: Roles) -> NeighbourModel:
        instances_df = self.choose_instances(roles.usable(train), roles)
        stored = build_stored_rows(
            instances_df, roles.features, roles.key, self.rule, roles.label
        )
        if not stored.count and not self.allow_empty:
            raise FitError("there are no usable training rows")
        return self.model_of(stored, roles)

    def fit_grid(
        self, settings: Sequence[Mapping[str, Any]], train: DataFrame, roles: Roles
    ) -> list[Model]:
        """Fit one model per setting, reusing the rows stored for the largest ``k`` if only ``k`` and ``gamma`` vary."""
        if any(set(setting) - {"k", "gamma"} for setting in settings):
            return super().fit_grid(settings, train, roles)
        learners = [self.with_setting(setting) for setting in settings]
        max_k_model = max(learners, key=lambda learner: learner.k).fit(train, roles)
        return [learner.model_of(max_k_model.stored, roles) for learner in learners]

    def predict_grid(
        self, models: Sequence[NeighbourModel], df: DataFrame
    ) -> DataFrame:
        """Predict with every model, running a single search if they all share the same stored rows.

        The shared search uses the largest ``k``; models with a smaller ``k`` use a prefix of its result.
        """
        max_k_model = max(models, key=lambda model: model.rule.k)
        if any(model.stored is not max_k_model.stored for model in models):
            return super().predict_grid(models, df)

        def build_predictions(neighbours: Column) -> dict[str, Column]:
            predictions = [
                model.conclude(first_neighbours(neighbours, model.rule))[PREDICTION]
                for model in models
            ]
            return {"_predictions": F.array(predictions)}

        predictions_df = max_k_model.index.search(
            df, max_k_model.features, build_predictions
        )
        return predictions_df.select(
            *df.columns, F.posexplode_outer("_predictions").alias(SETTING, PREDICTION)
        )


@dataclass(frozen=True)
class KnnClassifier(NeighbourLearner):
    """Classifies by majority vote of the k nearest training rows."""

    def model_of(self, stored: Materialized, roles: Roles) -> VotingModel:
        return VotingModel(roles.features, stored, self.rule._asdict(), self.block_rows)


@dataclass(frozen=True)
class HammingClassifier(Learner):
    """Classifies by majority vote of the k nearest training rows by Hamming distance, including ties with the k-th.

    Features may have any type, and no encoding or row key is needed. Values are compared null-safely as exact strings.
    """

    k: int = 5
    allow_empty: bool = False

    def fit(self, train: DataFrame, roles: Roles) -> CategoryVotingModel:
        counts_df = (
            train.dropna(subset=roles.label)
            .groupBy(*roles.features, roles.label)
            .agg(F.count("*").alias("_rows"))
        )
        columns = category_point(roles.features), roles.label, roles.label, "_rows"
        stored = materialize(
            counts_df.select(*columns).toDF("point", "id", "label", "weight")
        )
        if not stored.count and not self.allow_empty:
            raise FitError("there are no usable training rows")
        rule = Rule(self.k, "hamming", share_ties=True)
        return CategoryVotingModel(roles.features, stored, rule._asdict(), BLOCK_ROWS)


@dataclass(frozen=True)
class KnnRegressor(NeighbourLearner):
    """Predicts the mean label of the k nearest training rows. A positive ``gamma`` gives closer rows more weight."""

    gamma: float = 0.0

    def model_of(self, stored: Materialized, roles: Roles) -> AveragingModel:
        return AveragingModel(
            roles.features, stored, self.rule._asdict(), self.block_rows, self.gamma
        )


@dataclass(frozen=True)
class TypicalInstanceClassifier(KnnClassifier):
    """A k-NN classifier that stores only the most typical rows of each class."""

    k: int = 1
    per_class: int = 12

    def choose_instances(self, usable_df: DataFrame, roles: Roles) -> DataFrame:
        return find_most_typical(
            usable_df, roles.features, roles.label, roles.key, self.per_class
        )


@dataclass(frozen=True)
class CondensedClassifier(KnnClassifier):
    """Condensed nearest neighbour: stores only enough points to classify every training point correctly."""

    k: int = 1

    def choose_instances(self, usable_df: DataFrame, roles: Roles) -> DataFrame:
        return condense(usable_df, roles.features, roles.label, roles.key).where(
            "stored"
        )
