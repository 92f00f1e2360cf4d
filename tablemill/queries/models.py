"""Training and prediction queries for individual models, fitted on rows recorded before 2023."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.models.base import CONFIDENCE, Learner, Roles
from tablemill.models.baselines import NullClassifier, NullRegressor
from tablemill.models.linear import LeastSquares, LinearDiscriminant
from tablemill.models.logistic import LogisticClassifier
from tablemill.models.network import NeuralNetwork
from tablemill.models.tree import DecisionTree
from tablemill.operators.encoding import EncodeOrdinal
from tablemill.operators.metrics import PREDICTION, named_metrics
from tablemill.operators.preparation import Preparation, Stage
from tablemill.operators.scaling import Log1p, StandardScaler, TransformNumeric
from tablemill.plans.model_plan import ModelPlan, TrainedModel
from tablemill.plans.recipes import RING_CLASS_STEP
from tablemill.plans.registry import select_model
from tablemill.queries.inputs import (
    DIAGNOSIS_ROLES,
    RING_CLASS_ROLES,
    get_diagnosed_biopsies,
    get_training_rows,
)
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Location, Snapshots
from tablemill.sources.tables import SHELLFISH_MEASUREMENTS, WEATHER_FEATURES, Tables


def _fit_and_reload(
    learner: Learner, roles: Roles, metric: str, df: DataFrame, **stages: Stage
) -> TrainedModel:
    """Fit a model on the training rows, save it, and return the reloaded copy to simulate use in a later session."""
    plan = ModelPlan(learner, roles, named_metrics(metric), Preparation(stages))
    model_store = Snapshots(Location.scratch(df.sparkSession, "model"))
    save_state(plan.fit(get_training_rows(df)), model_store)
    return load_state(model_store)


def null_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the training majority class for every car as a classification baseline."""
    cars = Tables(spark, sf_dir)["cars"]
    model = NullClassifier().fit(get_training_rows(cars), Roles((), "acceptability"))
    return model.predict(cars.select("row_id", "acceptability"))


def null_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the mean training ring count for every shellfish as a regression baseline."""
    shellfish = Tables(spark, sf_dir)["shellfish"]
    model = NullRegressor().fit(get_training_rows(shellfish), Roles((), "rings"))
    return model.predict(shellfish.select("row_id", "rings"))


def train_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the ``linear`` model on the machines dataset and return the fitted model and preprocessing parameters."""
    tables = Tables(spark, sf_dir)
    model = select_model("linear", tables.catalog["machines"]).fit(
        get_training_rows(tables["machines"])
    )
    return model.describe(spark).drop("state_text")


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the label and classify every biopsy, including incomplete rows, with the ``discriminant`` model."""
    tables = Tables(spark, sf_dir)
    model = select_model("discriminant", tables.catalog["biopsies"]).fit(
        get_training_rows(get_diagnosed_biopsies(tables))
    )
    return model.predict(tables["biopsies"].drop("diagnosis")).select(
        "row_id", PREDICTION, CONFIDENCE
    )


def linear_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress log burned area on the weather features and return least-squares coefficients in the original units."""
    valid_fires = Tables(spark, sf_dir)["fires"].where(F.col("area") >= 0)
    fires = TransformNumeric({"area": Log1p()}, outputs={"area": "log_area"}).transform(
        valid_fires
    )
    model = _fit_and_reload(
        LeastSquares(), Roles(WEATHER_FEATURES, "log_area"), "mse", fires
    ).model
    return model.describe(spark).select(
        F.col("field_name").alias("term"),
        F.col("state_value").alias("coefficient"),
        F.lit(model.n_train).cast("bigint").alias("n_train"),
    )


def tree_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict car acceptability with a decision tree of max depth 5. Unknown categories yield a null prediction."""
    tables = Tables(spark, sf_dir)
    cars = tables["cars"]
    spec = tables.catalog["cars"].with_learned_levels(get_training_rows(cars))
    learner = DecisionTree(max_depth=5, classes=spec.levels([spec.label])[spec.label])
    encoder = EncodeOrdinal(spec.levels(spec.features))
    model = _fit_and_reload(
        learner, Roles(spec.features, spec.label), "accuracy", cars, encode=encoder
    )
    return model.predict(cars).select("row_id", PREDICTION, CONFIDENCE)


def linear_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each biopsy's probability of malignancy with lightly regularized logistic regression.

    The convergence status is logged and saved with the model.
    """
    tables = Tables(spark, sf_dir)
    model = _fit_and_reload(
        LogisticClassifier(penalty=0.005),
        DIAGNOSIS_ROLES,
        "accuracy",
        get_diagnosed_biopsies(tables),
    )
    return model.predict(tables["biopsies"]).select("row_id", "probability", PREDICTION)


def discriminant_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict shellfish age classes and their posterior probabilities with linear discriminant analysis."""
    shellfish = RING_CLASS_STEP.transform(Tables(spark, sf_dir)["shellfish"])
    model = _fit_and_reload(
        LinearDiscriminant(), RING_CLASS_ROLES, "accuracy", shellfish
    )
    return model.predict(shellfish).select(
        "row_id", PREDICTION, F.col(CONFIDENCE).alias("posterior")
    )


def mlp_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict shellfish age classes from standardized measurements using an MLP with five hidden units."""
    shellfish = RING_CLASS_STEP.transform(Tables(spark, sf_dir)["shellfish"])
    learner = NeuralNetwork(hidden=(5,), classes=(0, 1, 2))
    valid_shellfish = RING_CLASS_ROLES.usable(shellfish)
    model = _fit_and_reload(
        learner,
        RING_CLASS_ROLES,
        "accuracy",
        valid_shellfish,
        standardize=StandardScaler(SHELLFISH_MEASUREMENTS),
    )
    return model.predict(shellfish).select(
        "row_id", "ring_class", PREDICTION, CONFIDENCE
    )
