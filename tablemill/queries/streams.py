"""Queries that backfill each streaming job from its source table in several batches, with restarts between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.jobs.evaluation import RUN_ID
from tablemill.jobs.workspace import Workspace
from tablemill.models.neighbours import KnnClassifier
from tablemill.operators.metrics import PREDICTION, named_metrics
from tablemill.operators.missing import MedianImputer
from tablemill.operators.preparation import Preparation
from tablemill.plans.model_plan import ModelPlan
from tablemill.queries.inputs import (
    DIAGNOSIS_ROLES,
    get_complete_biopsies,
    load_prediction_log,
)
from tablemill.sources.artifacts import save_state
from tablemill.sources.storage import Location
from tablemill.sources.tables import (
    BENIGN,
    MALIGNANT,
    BIOPSY_SCORES,
    WEATHER_FEATURES,
    Tables,
)
from tablemill.streaming.feed import backfill
from tablemill.streaming.lines import InferenceStream, IngestStream
from tablemill.streaming.tallies import (
    DailyAccuracyStream,
    MonthlyClassStream,
    RunningSummaryStream,
)


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw lines as a stream and return the resulting counts per dataset and month."""
    tables = Tables(spark, sf_dir)
    job = IngestStream(Location.scratch(spark, "ingest-stream"), tables.catalog)
    backfill(job, tables["raw_lines"])
    return job.store.account_by_month()


def stream_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a 1-NN classifier fitted on the stored biopsies, then use it to score a stream of raw biopsy lines."""
    tables = Tables(spark, sf_dir)
    preparation = Preparation({"impute": MedianImputer(BIOPSY_SCORES)})
    plan = ModelPlan(
        KnnClassifier(k=1), DIAGNOSIS_ROLES, named_metrics("accuracy"), preparation
    )
    model_location = Workspace.scratch(spark).model("biopsies", "knn")
    save_state(plan.fit(get_complete_biopsies(tables)), model_location)

    job = InferenceStream(
        Location.scratch(spark, "inference-stream"),
        tables.catalog["biopsies"],
        model_location,
    )
    backfill(job, tables["raw_lines"].where(F.col("dataset") == job.spec.name))
    return job.predictions.read().select(
        "line_id", "sample_code", "neighbour_id", PREDICTION
    )


def stream_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily accuracy for each run on the cars dataset, updating it incrementally as predictions arrive."""
    prediction_log = load_prediction_log(Tables(spark, sf_dir))
    location = Location.scratch(spark, "evaluation-stream")
    job = DailyAccuracyStream(
        location, prediction_log.runs_on("cars"), prediction_log.labels["cars"].rows
    )
    backfill(
        job,
        prediction_log.entries.join(job.runs, RUN_ID, "left_semi").drop(
            "predicted_value"
        ),
    )
    return job.daily.read()


def stream_state_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute weather and burned-area statistics; the result matches a batch fit on all rows."""
    job = RunningSummaryStream(
        Location.scratch(spark, "summary-stream"), (*WEATHER_FEATURES, "area")
    )
    backfill(job, Tables(spark, sf_dir)["fires"].select(*job.columns))
    return job.state()


def stream_sample_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly biopsy counts by diagnosis, with the cumulative majority class (the null model's prediction)."""
    classes = {"n_benign": BENIGN, "n_malignant": MALIGNANT}
    job = MonthlyClassStream(
        Location.scratch(spark, "groups-stream"), "diagnosis", classes, BIOPSY_SCORES
    )
    backfill(
        job,
        Tables(spark, sf_dir)["biopsies"].select(
            "recorded_at", "diagnosis", *BIOPSY_SCORES
        ),
    )
    return job.history().withColumnRenamed("majority", "majority_diagnosis")
