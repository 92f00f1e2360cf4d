"""Export queries for models, results, logs and reports. Each query returns its output read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, union_all
from tablemill.jobs.dashboard import FORMATS, export_reports, read_report
from tablemill.jobs.evaluation import RUN_ID, ResultArchive, get_latest_entries
from tablemill.jobs.workspace import Workspace
from tablemill.models.baselines import NullRegressor
from tablemill.operators.encoding import OneHotEncoder
from tablemill.operators.metrics import named_metrics
from tablemill.operators.missing import (
    DropMissing,
    MeanImputer,
    MedianImputer,
    NullNonFinite,
)
from tablemill.operators.outliers import RangeFences
from tablemill.operators.preparation import Preparation
from tablemill.operators.scaling import StandardScaler
from tablemill.plans.model_plan import ModelPlan
from tablemill.plans.recipes import split_by_year
from tablemill.queries.inputs import RINGS_ROLES, get_training_rows
from tablemill.queries.profiles import class_distribution
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Location
from tablemill.sources.tables import (
    SHELLFISH_MEASUREMENTS,
    SCHEMAS,
    WEATHER_FEATURES,
    Tables,
)


def export_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a shellfish baseline and its preprocessing as one artifact, reload it, and return its fitted state."""
    stages = {
        "impute": MedianImputer(SHELLFISH_MEASUREMENTS),
        "standardize": StandardScaler(SHELLFISH_MEASUREMENTS),
        "encode": OneHotEncoder("sex", "sex_hot"),
    }
    plan = ModelPlan(
        NullRegressor(allow_empty=True),
        RINGS_ROLES,
        named_metrics("mse"),
        Preparation(stages),
    )
    model_store = Workspace.scratch(spark).model("shellfish", "null_model")
    save_state(
        plan.fit(get_training_rows(Tables(spark, sf_dir)["shellfish"])), model_store
    )
    return (
        load_state(model_store)
        .describe(spark)
        .select("component", "field_name", "item", "state_value")
    )


def export_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the predictions of all runs, then re-export the inference runs with only their latest entries."""
    tables = Tables(spark, sf_dir)
    predictions = tables["predictions"]
    inference_runs = tables["model_runs"].where(F.col("run_mode") == "inference")
    archive = ResultArchive(Location.scratch(spark, "results"), SCHEMAS["predictions"])
    archive.export(predictions.distinct(), export_no=1)
    archive.export(
        get_latest_entries(predictions.join(inference_runs, RUN_ID, "left_semi")),
        export_no=2,
    )
    return archive.summary.read()


def export_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the audit log for cleaning the fires dataset: row and null counts per split after each stage."""
    fires = split_by_year(Tables(spark, sf_dir)["fires"])
    audit_columns = (*WEATHER_FEATURES, "area")
    stages = {
        "load": NullNonFinite(audit_columns),
        "drop_unlabelled": DropMissing(["area"]),
        "impute": MeanImputer(WEATHER_FEATURES),
        "drop_outliers": RangeFences({"area": (0.0, float("inf"))}),
    }
    fitted = Preparation(stages).fit(get_training_rows(fires))
    return (
        Workspace.scratch(spark)
        .run("fires-cleaning")
        .write_log(fitted.audit(fires, audit_columns))
    )


def export_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the class distributions for a charting tool and return the exported rows tagged by file format."""
    dashboard_location = Location.scratch(spark, "dashboard")
    export_reports(
        {"classes": checkpoint(class_distribution(spark, sf_dir))}, dashboard_location
    )
    return union_all(
        read_report(dashboard_location, "classes", fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in FORMATS
    )
