"""Feature engineering jobs for each dataset. Each job writes its prepared rows and returns them from storage."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.jobs import features
from tablemill.jobs.runs import prepare_table
from tablemill.jobs.workspace import Run, Workspace
from tablemill.operators.domains import NullOutOfRange, find_violations
from tablemill.operators.extraction import AssembleVector
from tablemill.operators.missing import MeanImputer, MedianImputer
from tablemill.operators.preparation import Preparation
from tablemill.operators.splitting import SPLIT, before
from tablemill.plans import recipes
from tablemill.plans.recipes import RECORDED_AT, YEARLY_SPLIT, split_by_year
from tablemill.plans.registry import select_model
from tablemill.queries.inputs import get_training_rows
from tablemill.sources.catalog import REGRESSION, DatasetSpec, Field
from tablemill.sources.storage import Location
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    WEATHER_FEATURES,
    Tables,
)

_prepare = partial(features.feature_job, calendar=YEARLY_SPLIT)


def _create_run(spark: SparkSession, dataset: str) -> Run:
    return Workspace.scratch(spark).run(f"{dataset}-features")


def feature_job_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode the cars dataset, imputing null and misspelt feature values with the training mode."""
    tables = Tables(spark, sf_dir)
    spec = tables.catalog["cars"].with_learned_levels(get_training_rows(tables["cars"]))
    columns = ["row_id", SPLIT, *spec.features, "label", "n_filled"]
    cars = split_by_year(tables["cars"])
    return _prepare(cars, recipes.cars(spec), _create_run(spark, "cars"), columns).rows


def feature_job_biopsies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and normalize biopsy scores, and write the discarded out-of-range scores to a separate table."""
    biopsies = split_by_year(Tables(spark, sf_dir)["biopsies"])
    run = _create_run(spark, "biopsies")
    min_score, max_score = recipes.SCORE_RANGE
    score_fields = [
        Field(name, "int", min_value=min_score, max_value=max_score)
        for name in BIOPSY_SCORES
    ]
    run.table("out_of_range").write(find_violations(biopsies, score_fields, "row_id"))
    return _prepare(
        biopsies,
        recipes.biopsies(),
        run,
        ["row_id", SPLIT, *BIOPSY_SCORES, "malignant"],
    ).rows


def feature_job_ballots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each ballot into a feature vector, and save the vote column and value for each index."""
    ballots = split_by_year(Tables(spark, sf_dir)["ballots"])
    run = _create_run(spark, "ballots")
    columns = ["party", RECORDED_AT, SPLIT, "features", "n_invalid"]
    prepared = _prepare(ballots, recipes.ballots(), run, columns)
    run.table("feature_names").write(prepared.preparation.describe(spark))
    return prepared.rows


def feature_job_shellfish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, encode and standardize the shellfish dataset, logging row counts after each stage."""
    shellfish = split_by_year(Tables(spark, sf_dir)["shellfish"])
    run = _create_run(spark, "shellfish")
    columns = [
        "row_id",
        SPLIT,
        *SHELLFISH_MEASUREMENTS,
        "sex_f",
        "sex_i",
        "sex_m",
        "ring_class",
    ]
    prepared = _prepare(shellfish, recipes.shellfish(), run, columns)
    run.write_log(
        prepared.preparation.audit(shellfish, [*SHELLFISH_MEASUREMENTS, "rings"])
    )
    return prepared.rows


def feature_job_machines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform and standardize the machine features. ``erp`` is excluded to avoid target leakage."""
    machines = split_by_year(Tables(spark, sf_dir)["machines"])
    columns = ["row_id", SPLIT, *MACHINE_FEATURES, "prp"]
    return _prepare(
        machines, recipes.machines(), _create_run(spark, "machines"), columns
    ).rows


def feature_job_fires(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cyclically encode month and weekday, normalize the weather features and log-transform the burned area."""
    tables = Tables(spark, sf_dir)
    spec = tables.catalog["fires"]
    columns = [
        "row_id",
        SPLIT,
        *recipes.build_cyclic_encoder(spec).outputs,
        *WEATHER_FEATURES,
        "log_area",
    ]
    fires = split_by_year(tables["fires"])
    return _prepare(
        fires, recipes.fires(spec), _create_run(spark, "fires"), columns
    ).rows


def feature_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build model-agnostic shellfish features using stages derived from the dataset config instead of a recipe."""
    tables = Tables(spark, sf_dir)
    plan = select_model("linear", tables.catalog["shellfish"])
    preparation = Preparation(
        {**plan.preparation.stages, "assemble": AssembleVector(plan.roles.features)}
    )
    shellfish = split_by_year(tables["shellfish"])
    run = _create_run(spark, "shellfish")
    return _prepare(
        shellfish, preparation, run, ["row_id", SPLIT, "features", "rings"]
    ).rows


def feature_selection_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin the burned area into five classes and select the top five encoded features by information gain.

    The configured imputation, indexing, binning and selection stages are all fitted on the labelled training rows.
    """
    calendar_fields = [
        Field(name, "string", kind="nominal") for name in ("month_name", "day_name")
    ]
    spec = DatasetSpec(
        "fires",
        REGRESSION,
        (
            *calendar_fields,
            *map(Field, WEATHER_FEATURES),
            Field("area", role="label", min_value=0),
        ),
    )
    fires = Tables(spark, sf_dir)["fires"]
    run = _create_run(spark, "fires")
    preparation, prepared_df = prepare_table(
        recipes.FIRE_SELECTION_CONFIG, spec, fires, "row_id", run
    )
    selector = preparation.steps["select"]
    features_col = F.array(*selector.outputs).cast("array<int>").alias("features")
    return prepared_df.select(
        "row_id",
        SPLIT,
        F.col("area").alias("label"),
        F.lit(selector.columns).alias("selected"),
        features_col,
    )


def write_processed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute out-of-range and missing machine features and write the result partitioned by split."""
    stages = {
        "ranges": NullOutOfRange(dict.fromkeys(MACHINE_FEATURES, (0, None))),
        "impute": MedianImputer(MACHINE_FEATURES, fallback=0.0),
    }
    machines = split_by_year(Tables(spark, sf_dir)["machines"])
    columns = ["row_id", SPLIT, *MACHINE_FEATURES, "prp"]
    return _prepare(
        machines, Preparation(stages), _create_run(spark, "machines"), columns
    ).rows


def write_processed_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load fire features from two batches that overlap by a year, then replay the second batch."""
    fires = split_by_year(Tables(spark, sf_dir)["fires"])
    columns = ["row_id", SPLIT, "temp_c", "wind"]
    first_batch = fires.where(before(RECORDED_AT, date(2024, 7, 1))).select(columns)
    second_batch = fires.where(~before(RECORDED_AT, date(2023, 7, 1))).select(columns)

    preparation = Preparation({"impute": MeanImputer(["temp_c", "wind"])})
    table = features.IncrementalFeatureTable(
        Location.scratch(spark, "fires"), preparation, "row_id"
    )
    table.load(first_batch, load_no=1)
    table.load(second_batch, load_no=2)
    return table.load(second_batch, load_no=2)
