"""Queries for end-to-end training and inference runs."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import parallel_map, create_local_df, union_all
from tablemill.jobs import dashboard, runs
from tablemill.jobs.retraining import retrain_by_period
from tablemill.jobs.training import RunResult, TrainingRun
from tablemill.jobs.workspace import Workspace
from tablemill.models.base import CONFIDENCE, Roles
from tablemill.models.baselines import NullRegressor
from tablemill.models.linear import LeastSquares
from tablemill.models.logistic import LOG_ODDS, LogisticClassifier
from tablemill.models.mllib import MllibLearner
from tablemill.models.neighbours import KnnClassifier
from tablemill.models.tree import LEAF_DEPTH
from tablemill.operators.domains import NullOutOfRange
from tablemill.operators.metrics import (
    METRICS,
    PREDICTION,
    PROBABILITIES,
    Metric,
    build_metric_columns,
    named_metrics,
)
from tablemill.operators.missing import CountMissing, MeanImputer, MedianImputer
from tablemill.operators.outliers import ZScoreOutliers
from tablemill.operators.preparation import Preparation
from tablemill.operators.splitting import SPLIT, TEST
from tablemill.plans import recipes
from tablemill.plans.model_plan import ModelPlan
from tablemill.plans.recipes import (
    LINEAR_CONFIGS,
    RECORDED_AT,
    VALIDATION_FROM,
    is_training_row,
    split_by_year,
)
from tablemill.plans.registry import ModelConfig, register_model, select_model
from tablemill.queries.inputs import (
    DIAGNOSIS_ROLES,
    PERFORMANCE_ROLES,
    RINGS_ROLES,
    get_complete_biopsies,
    get_diagnosed_biopsies,
    build_regression_spec,
    get_training_rows,
)
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.catalog import CLASSIFICATION, REGRESSION, DatasetSpec, Field
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    MALIGNANT,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    Tables,
)


def _run_model(
    tables: Tables, workspace: Workspace, model_name: str, dataset: str, mode: str
) -> RunResult:
    return runs.run_model(
        model_name,
        dataset,
        mode,
        lines=tables["raw_lines"],
        catalog=tables.catalog,
        workspace=workspace,
    )


def _get_metric_value(metric_name: str, column: str = "metric_value") -> Column:
    """Return an aggregate expression that extracts one metric from long-format metric rows."""
    return F.max(F.when(F.col("metric") == metric_name, F.col(column)))


def training_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the default training job, a majority-class baseline on the raw car records.

    Returns row counts and accuracy per split, computed from the saved predictions.
    """
    result = _run_model(
        Tables(spark, sf_dir),
        Workspace.scratch(spark),
        "null_model",
        "cars",
        runs.TRAINING,
    )
    label = result.model.roles.label
    return result.predictions.groupBy(SPLIT, PREDICTION).agg(
        F.count("*").alias("n_rows"),
        F.count(label).alias("n_labelled"),
        F.count_if(F.col(label) == F.col(PREDICTION)).alias("n_correct"),
        *build_metric_columns(named_metrics("accuracy"), label),
    )


def training_run_all_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a baseline for every configured dataset and report metrics for each split with labelled records.

    A dataset with no training labels gets a null baseline and null metrics instead of failing the job.
    """
    tables = Tables(spark, sf_dir)
    results = runs.train_all_datasets(
        ModelConfig("null_model", {"allow_empty": True}),
        lines=tables["raw_lines"],
        catalog=tables.catalog,
        workspace=Workspace.scratch(spark),
    )

    def summarize_baseline(spec: DatasetSpec) -> DataFrame:
        if spec.task == CLASSIFICATION:
            metric = "accuracy"
            baseline = F.col(PREDICTION).cast("string").alias("predicted_class")
        else:
            metric = "mse"
            baseline = F.col(PREDICTION).alias("predicted_value")
        metric_value = F.when(
            F.count(PREDICTION) > 0,
            METRICS[metric].value(F.col(spec.label), F.col(PREDICTION)),
        )
        labelled = results[spec.name].predictions.dropna(subset=spec.label)
        per_split = labelled.groupBy(F.lit(spec.name).alias("dataset"), SPLIT, baseline)
        return per_split.agg(
            F.count("*").alias("n_labelled"), metric_value.alias(metric)
        )

    schema = (
        "dataset string, split string, n_labelled bigint, predicted_class string, accuracy double, "
        "predicted_value double, mse double"
    )
    return union_all(
        [create_local_df(spark, [], schema), *map(summarize_baseline, tables.catalog)]
    )


def training_run_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune a k-NN biopsy classifier on the validation split, then evaluate only the best k on the test split."""
    plan = ModelPlan(
        KnnClassifier(),
        DIAGNOSIS_ROLES,
        named_metrics("accuracy"),
        Preparation({"impute": MedianImputer(BIOPSY_SCORES, fallback=0.0)}),
        grid={"k": (1, 3, 5, 7)},
        scored_splits=(TEST,),
    )
    run = TrainingRun(
        Workspace.scratch(spark), "biopsies", "knn", plan, calendar=recipes.YEARLY_SPLIT
    )
    result = run.complete(
        lambda: split_by_year(get_diagnosed_biopsies(Tables(spark, sf_dir)))
    )
    is_best = F.col("setting_rank") == 1
    return result.validation.select(
        "k",
        "n_validation",
        F.col("accuracy").alias("validation_accuracy"),
        is_best.alias("chosen"),
        F.when(
            is_best, result.metrics.agg(_get_metric_value("accuracy")).scalar()
        ).alias("test_accuracy"),
    )


def training_run_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a burned-area baseline run during prediction, then resume it using only its checkpoint files.

    Returns the saved stage log, which shows the attempt that completed each stage.
    """
    fires = split_by_year(Tables(spark, sf_dir)["fires"]).select(
        "row_id", SPLIT, "area"
    )
    plan = ModelPlan(
        NullRegressor(allow_empty=True),
        Roles((), "area", "row_id"),
        named_metrics("mse"),
    )
    workspace = Workspace.scratch(spark)
    TrainingRun(workspace, "fires", "null_model", plan).attempt(
        lambda: fires, stop_after="predict-train"
    )
    resumed_run = TrainingRun(workspace, "fires", "null_model", plan)
    resumed_run.attempt(lambda: fires, resume=True)
    return resumed_run.stage_log()


def training_run_configured(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train least squares models on machines and shellfish, each with its configured preprocessing stages.

    Returns the exported model's prediction for every row, and whether the model was fitted on that row.
    """
    tables = Tables(spark, sf_dir)
    workspace = Workspace.scratch(spark)

    def train_and_predict(spec: DatasetSpec) -> DataFrame:
        config = ModelConfig.of(LINEAR_CONFIGS[spec.name])
        df = tables[spec.name]
        runs.train_on_table(config, spec, df, "row_id", workspace)
        pipeline = load_state(workspace.model(spec.name, config.name))
        predictions = pipeline.model.predict(pipeline.preparation.mark(df, "kept"))
        used_in_fit = (F.col("kept") & is_training_row()).alias("fitted")
        return predictions.select(
            F.lit(spec.name).alias("dataset"), "row_id", used_in_fit, PREDICTION
        )

    specs = build_regression_spec("machines", PERFORMANCE_ROLES), build_regression_spec(
        "shellfish", RINGS_ROLES
    )
    return union_all(parallel_map(spark, train_and_predict, specs))


def training_run_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a four-class logistic regression on the car records that contain only declared category levels.

    Returns each split's saved confusion matrix and per-class metrics, with the mean predicted probability per cell.
    """
    tables = Tables(spark, sf_dir)
    cars = tables["cars"]
    config = ModelConfig.of(recipes.CAR_SOFTMAX_CONFIG)
    spec = tables.catalog["cars"].with_learned_levels(get_training_rows(cars))
    result = runs.train_on_table(config, spec, cars, "row_id", Workspace.scratch(spark))

    cell_keys = [SPLIT, "label", PREDICTION]
    exploded_probs = F.explode(PROBABILITIES).alias(PREDICTION, "probability")
    probabilities = result.predictions.select(
        SPLIT, F.col(spec.label).alias("label"), exploded_probs
    )
    means = probabilities.groupBy(cell_keys).agg(
        F.avg("probability").alias("mean_probability")
    )
    class_metrics = result.reports["class_metrics"].withColumnRenamed(
        "class_name", "label"
    )
    joined = means.join(result.reports["confusion_matrix"], cell_keys, "left").join(
        class_metrics, [SPLIT, "label"]
    )
    n_rows = F.coalesce("n_pairs", F.lit(0)).alias("n_rows")
    return joined.select(
        *cell_keys, n_rows, "mean_probability", "precision", "recall", "f1"
    )


def training_run_continuous_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an exact decision tree for three age classes on unbinned measurements and prune it on the validation split.

    Returns the saved prediction for every shellfish, which is null if a measurement is missing.
    """
    config = ModelConfig.of(recipes.RING_TREE_CONFIG)
    spec = build_regression_spec("shellfish", RINGS_ROLES)
    result = runs.train_on_table(
        config,
        spec,
        Tables(spark, sf_dir)["shellfish"],
        "row_id",
        Workspace.scratch(spark),
    )
    return result.predictions.select("row_id", LEAF_DEPTH, PREDICTION, CONFIDENCE)


def training_run_open_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train ridge regression for machine performance with a weight for every vendor and every model name.

    Returns the exported model's prediction for every machine, with those two weights.
    """
    base_spec = build_regression_spec("machines", PERFORMANCE_ROLES)
    nominal_fields = [
        Field(name, "string", "id", "nominal") for name in ("vendor", "model_name")
    ]
    config = ModelConfig.of(recipes.NAMED_MACHINES_CONFIG)
    spec = replace(base_spec, fields=(*nominal_fields, *base_spec.fields))
    machines = Tables(spark, sf_dir)["machines"].select(
        "row_id", RECORDED_AT, *spec.names()
    )
    workspace = Workspace.scratch(spark)
    runs.train_on_table(config, spec, machines, "row_id", workspace)
    predictions = load_state(workspace.model(spec.name, config.name)).predict(machines)
    return predictions.selectExpr(
        "row_id", "vendor_weight", "model_name_weight AS model_weight", PREDICTION
    )


def tune_cross_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune k-NN for machine performance with five-fold cross-validation, then refit and test only the best k."""
    config = ModelConfig(
        "knn",
        settings={"metric": "manhattan"},
        grid={"k": (1, 5, 15, 25)},
        metrics=["mse"],
        stages=[{"stage": "impute_median", "fallback": 0.0}],
        folds=5,
        split={"test_from": VALIDATION_FROM.isoformat()},
    )
    machines = Tables(spark, sf_dir)["machines"].dropna(subset="prp")
    spec = build_regression_spec("machines", PERFORMANCE_ROLES)
    result = runs.train_on_table(
        config, spec, machines, "row_id", Workspace.scratch(spark)
    )
    is_best = F.col("setting_rank") == 1
    test_mse = F.when(
        is_best, result.metrics.agg(_get_metric_value("mse")).scalar()
    ).alias("test_mse")
    return result.validation.select(
        "k", F.col("mse").alias("mean_mse"), "sd_mse", is_best.alias("chosen"), test_mse
    )


def workspace_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a baseline and a linear model on three datasets, then compare the six runs using their saved artifacts."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace.scratch(spark)

    def train(job: tuple[DatasetSpec, str]) -> None:
        spec, model_name = job
        config = ModelConfig(
            model_name,
            features=spec.names("feature", "numeric"),
            complete_rows=True,
            prepare=False,
        )
        runs.train_on_table(config, spec, tables[spec.name], "row_id", workspace)

    specs = [tables.catalog[name] for name in ("shellfish", "machines", "fires")]
    parallel_map(spark, train, product(specs, ("null_model", "linear")))
    count_columns = ("n_loaded", "n_kept", "n_train")
    error_columns = ("validation_rmse", "test_rmse")
    comparison = dashboard.workspace_dashboard(workspace, "rmse")
    return comparison.select(
        "dataset", "model_name", *count_columns, *error_columns, "gain", "model_rank"
    )


def retrain_sample_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain the logistic biopsy classifier after every quarter and evaluate each version on the next quarter."""

    def log_loss(label: Column, _: Column) -> Column:
        margin = F.when(label == MALIGNANT, 1).otherwise(-1) * F.col(LOG_ODDS)
        return F.avg(F.greatest(-margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))))

    metrics = named_metrics("accuracy") | {"log_loss": Metric(CLASSIFICATION, log_loss)}
    plan = ModelPlan(LogisticClassifier(penalty=0.005), DIAGNOSIS_ROLES, metrics)
    workspace = Workspace.scratch(spark)
    quarter = F.trunc(F.col(RECORDED_AT).cast("date"), "quarter").alias("quarter_start")
    biopsies = get_complete_biopsies(Tables(spark, sf_dir)).select(
        "row_id", *BIOPSY_SCORES, "diagnosis", quarter
    )
    model_location = workspace.model("biopsies", "linear")
    history = retrain_by_period(
        biopsies,
        "quarter_start",
        plan,
        workspace.run("biopsies-retraining"),
        model_location,
    )
    return history.select("quarter_start", "n_train", "n_test", *metrics)


@register_model("poisson_counts")
def poisson_counts(spec: DatasetSpec) -> ModelPlan:
    """Build a plug-in Poisson regression plan for count labels, with a custom learner, grid, stages and metric."""
    features = spec.names("feature", "numeric")
    within_one = Metric(
        REGRESSION,
        lambda label, prediction: F.avg(
            (F.abs(prediction - label) <= 1).cast("double")
        ),
        higher_is_better=True,
    )
    stages = {
        "ranges": NullOutOfRange({**spec.ranges(features), spec.label: (0, None)}),
        "impute": MeanImputer(features, fallback=0.0),
        "drop_outliers": ZScoreOutliers(features, threshold=5.0),
    }
    return ModelPlan(
        MllibLearner(GeneralizedLinearRegression, {"family": "poisson"}),
        Roles(features, spec.label),
        named_metrics("mae", "rmse") | {"within_one": within_one},
        Preparation(stages),
        grid={"regParam": (0.0001, 0.01)},
    )


def training_run_custom_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train ``poisson_counts`` on the raw shellfish records and return the selected penalty and the metrics."""
    result = _run_model(
        Tables(spark, sf_dir),
        Workspace.scratch(spark),
        "poisson_counts",
        "shellfish",
        runs.TRAINING,
    )
    penalty = result.model.config["setting"]["regParam"]
    return result.metrics.select(
        F.lit("poisson_counts").alias("model_name"),
        F.lit(penalty).alias("penalty"),
        "*",
    )


def training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the built-in tree on the raw car records with their configured preprocessing; return metrics per split."""
    return _run_model(
        Tables(spark, sf_dir), Workspace.scratch(spark), "tree", "cars", runs.TRAINING
    ).metrics


def model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit least squares for machine performance on saved preprocessed rows and return error metrics per split."""
    config = ModelConfig(
        "linear", metrics=("rmse", "mae", "relative_deviation"), prepare=False
    )
    complete_rows = PERFORMANCE_ROLES.usable(Tables(spark, sf_dir)["machines"])
    machines = complete_rows.select("row_id", RECORDED_AT, *MACHINE_FEATURES, "prp")
    spec = build_regression_spec("machines", PERFORMANCE_ROLES)
    metrics = runs.train_on_table(
        config, spec, machines, "row_id", Workspace.scratch(spark)
    ).metrics
    return metrics.groupBy(SPLIT).agg(
        _get_metric_value("rmse", "n_pairs").alias("n_rows"),
        *[_get_metric_value(name).alias(name) for name in config.metrics],
    )


def inference_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a linear model fitted on the shellfish table, then score the raw shellfish records in inference mode."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    stages = {
        "count_missing": CountMissing(SHELLFISH_MEASUREMENTS, "n_filled"),
        "impute": MeanImputer(SHELLFISH_MEASUREMENTS, fallback=0.0),
    }
    plan = ModelPlan(
        LeastSquares(), RINGS_ROLES, named_metrics("mse"), Preparation(stages)
    )
    save_state(plan.fit(tables["shellfish"]), workspace.model("shellfish", "linear"))
    result = _run_model(tables, workspace, "linear", "shellfish", runs.INFERENCE)
    return result.predictions.select("line_id", "rings", "n_filled", PREDICTION)


def inference_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the raw machine records, then load the exported model and score every row of the machines table."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace.scratch(spark)
    _run_model(tables, workspace, "linear", "machines", runs.TRAINING)
    pipeline = load_state(workspace.model("machines", "linear"))
    metrics = select_model("linear", tables.catalog["machines"]).metrics
    result = runs.inference_job(
        tables["machines"], pipeline, metrics, workspace.run("stored-machines")
    )
    return result.predictions.select("row_id", "prp", PREDICTION)
