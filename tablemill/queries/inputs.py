"""Input filters and helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.jobs.evaluation import LABEL, Labels, PredictionLog
from tablemill.models.base import Roles
from tablemill.operators.preparation import Stage
from tablemill.operators.splitting import SPLIT
from tablemill.plans.recipes import is_training_row, split_by_year
from tablemill.sources.catalog import CLASSIFICATION, REGRESSION, DatasetSpec, Field
from tablemill.sources.tables import (
    BENIGN,
    MACHINE_FEATURES,
    MALIGNANT,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    Tables,
)

DIAGNOSIS_ROLES = Roles(BIOPSY_SCORES, "diagnosis", "row_id")
RINGS_ROLES = Roles(SHELLFISH_MEASUREMENTS, "rings", "row_id")
RING_CLASS_ROLES = Roles(SHELLFISH_MEASUREMENTS, "ring_class", "row_id")
PERFORMANCE_ROLES = Roles(MACHINE_FEATURES, "prp", "row_id")


def build_regression_spec(dataset: str, roles: Roles) -> DatasetSpec:
    """Build a regression dataset spec containing only the numeric features and label in ``roles``."""
    return DatasetSpec(
        dataset,
        REGRESSION,
        (*map(Field, roles.features), Field(roles.label, role="label")),
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.where(is_training_row())


def get_holdout_rows(df: DataFrame) -> DataFrame:
    return df.where(~is_training_row())


def fit_and_transform(stage: Stage, df: DataFrame) -> DataFrame:
    """Fit a stage on the training rows and transform all rows with it."""
    return stage.fit(get_training_rows(df)).transform(df)


def get_diagnosed_biopsies(tables: Tables) -> DataFrame:
    return tables["biopsies"].where(F.col("diagnosis").isin(BENIGN, MALIGNANT))


def get_complete_biopsies(tables: Tables) -> DataFrame:
    """Return the biopsies with a valid diagnosis and all nine scores."""
    return DIAGNOSIS_ROLES.usable(get_diagnosed_biopsies(tables))


def load_prediction_log(tables: Tables, run_mode: str | None = None) -> PredictionLog:
    """Load the prediction log with the car and shellfish labels, optionally filtering runs by ``run_mode``."""

    def load_labels(dataset: str, task: str, label_col: str) -> Labels:
        return Labels(
            task,
            split_by_year(tables[dataset]).select(
                "row_id", SPLIT, F.col(label_col).alias(LABEL)
            ),
        )

    runs = tables["model_runs"]
    return PredictionLog(
        entries=tables["predictions"],
        runs=runs.where(F.col("run_mode") == run_mode) if run_mode else runs,
        labels={
            "cars": load_labels("cars", CLASSIFICATION, "acceptability"),
            "shellfish": load_labels("shellfish", REGRESSION, "rings"),
        },
    )
