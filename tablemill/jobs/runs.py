"""End-to-end training and inference runs on raw lines, files or typed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, parallel_map, run_in_parallel, union_all
from tablemill.jobs.dashboard import export_reports
from tablemill.jobs.features import PreparedData, feature_job
from tablemill.jobs.ingest import StagedLines
from tablemill.jobs.training import QUARANTINE, RunResult, TrainingRun, save_reports
from tablemill.jobs.workspace import Run, Workspace
from tablemill.operators.metrics import PREDICTION, Metric, score
from tablemill.operators.splitting import SPLIT, TEST, TRAIN, in_split
from tablemill.plans.model_plan import ModelPlan, TrainedModel
from tablemill.plans.registry import RECORD_KEY, ModelConfig, select_model
from tablemill.plans.splits import SplitConfig
from tablemill.sources import delimited
from tablemill.sources.artifacts import load_state
from tablemill.sources.catalog import Catalog, DatasetSpec, validate_choice
from tablemill.sources.data_files import DataFiles
from tablemill.sources.storage import Snapshots

TRAINING, INFERENCE = MODES = ("training", "inference")

Splitter = Callable[[DataFrame], DataFrame]


def run_model(
    model: str | ModelConfig,
    dataset: str,
    mode: str,
    *,
    lines: DataFrame,
    catalog: Catalog,
    workspace: Workspace,
    run_id: str | None = None,
    split: Splitter | None = None,
    resume: bool = False,
) -> RunResult:
    """Run training or inference for a model on a dataset's raw lines.

    In ``training`` mode, records are split by ``split`` if given, otherwise according to the config, and passed to a
    :class:`TrainingRun`; ``resume`` continues an interrupted run. In ``inference`` mode, the exported preprocessing
    and model are applied instead. Both modes quarantine rejected lines and save predictions, metrics, dashboard
    tables and a log under the run ID.
    """
    validate_choice(mode, MODES, "mode")
    spec = catalog[dataset]
    config = ModelConfig.of(model)
    run = workspace.run(run_id or f"{dataset}-{config.name}-{mode}")
    load_records = partial(_parse_records, lines, spec, run)
    if mode == TRAINING:
        return _train(
            config, spec, load_records, RECORD_KEY, workspace, run.run_id, split, resume
        )
    plan = select_model(config, spec)
    trained_model = load_state(workspace.model(dataset, config.name))
    return inference_job(
        load_records(), trained_model, plan.metrics, run, spec.features, plan.reports
    )


def _parse_records(lines: DataFrame, spec: DatasetSpec, run: Run) -> DataFrame:
    classified_df = checkpoint(delimited.get_dataset_lines(lines, spec))
    run.note(
        QUARANTINE, run.table(QUARANTINE).write(delimited.set_aside(classified_df))
    )
    return delimited.records(classified_df, spec)


def run_on_files(
    model: str | Mapping[str, Any],
    files: DataFiles,
    mode: str,
    workspace: Workspace,
    **options: Any,
) -> RunResult:
    """Call :func:`run_model` on a dataset's files. The model config overrides the dataset config.

    Defaults to a random split if neither specifies one, because lines in plain files have no timestamps.
    """
    spec, run_config = files.read_config()
    overrides = {"name": model} if isinstance(model, str) else model
    config = ModelConfig.of({"split": {"method": "random"}, **run_config, **overrides})
    lines = files.lines(spec.name)
    catalog = Catalog([spec])
    return run_model(
        config,
        spec.name,
        mode,
        lines=lines,
        catalog=catalog,
        workspace=workspace,
        **options,
    )


def train_on_table(
    model: str | ModelConfig,
    spec: DatasetSpec,
    df: DataFrame,
    key: str,
    workspace: Workspace,
    run_id: str | None = None,
    resume: bool = False,
) -> RunResult:
    """Run training on a DataFrame that is already typed and has a unique key."""
    return _train(
        ModelConfig.of(model), spec, lambda: df, key, workspace, run_id, None, resume
    )


def prepare_table(
    config: Mapping[str, Any], spec: DatasetSpec, df: DataFrame, key: str, run: Run
) -> PreparedData:
    """Run only data preparation, using the model-independent keys of a model config, such as ``stages``.

    Every row is saved with its key, split, label and features. Rows that a stage drops are excluded only from fitting.
    """
    model_config = ModelConfig.of({"name": "null_model", "stages": [], **config})
    plan = select_model(model_config, spec, key)
    split = SplitConfig(**model_config.split)
    columns = [key, SPLIT, spec.label, *plan.roles.features, *plan.roles.categories]
    split_df = plan.admitted(split.assign(df, key, spec.label))
    prepared = feature_job(
        split_df, plan.preparation, run, columns, split.calendar, keep_rows=True
    )
    run.export_log()
    return prepared


def prepare_files(
    files: DataFiles, workspace: Workspace, run_id: str | None = None
) -> PreparedData:
    """Call :func:`prepare_table` on the records in a dataset's files, using the ``run`` section of its config."""
    spec, run_config = files.read_config()
    run = workspace.run(run_id or f"{spec.name}-features")
    records_df = _parse_records(files.lines(spec.name), spec, run)
    return prepare_table(
        {"split": {"method": "random"}, **run_config}, spec, records_df, RECORD_KEY, run
    )


def train_all_datasets(
    model: str | ModelConfig,
    *,
    lines: DataFrame,
    catalog: Catalog,
    workspace: Workspace,
    split: Splitter | None = None,
) -> dict[str, RunResult]:
    """Train one model per catalog dataset in parallel. The lines are read and validated only once."""
    specs = list(catalog)
    config = ModelConfig.of(model)
    staged = StagedLines(lines, catalog)
    workspace.run(f"deliveries-{config.name}").table(QUARANTINE).write(
        staged.set_aside()
    )

    def train_dataset(spec: DatasetSpec) -> RunResult:
        return _train(
            config,
            spec,
            lambda: staged.records(spec),
            RECORD_KEY,
            workspace,
            None,
            split,
            resume=False,
        )

    return {
        spec.name: result
        for spec, result in zip(
            specs, parallel_map(lines.sparkSession, train_dataset, specs)
        )
    }


def _train(
    config: ModelConfig,
    spec: DatasetSpec,
    load_fn: Callable[[], DataFrame],
    key: str,
    workspace: Workspace,
    run_id: str | None,
    split: Splitter | None,
    resume: bool,
) -> RunResult:
    split_config = SplitConfig(**config.split)
    plan = select_model(config, spec, key)
    # A custom split function can only be compared by name when the run is resumed.
    split_metadata = (
        getattr(split, "__qualname__", type(split).__qualname__)
        if split
        else asdict(split_config)
    )
    input_metadata = {"dataset": asdict(spec), "split": split_metadata}
    calendar = None if split else split_config.calendar
    exclude_cols = (*spec.features, *config.categories)
    training_run = TrainingRun(
        workspace,
        spec.name,
        config.name,
        plan,
        run_id,
        exclude_cols,
        input_metadata,
        calendar,
    )
    return training_run.complete(
        lambda: (
            split(load_fn())
            if split
            else split_config.assign(load_fn(), key, spec.label)
        ),
        resume,
    )


def inference_job(
    df: DataFrame,
    trained_model: TrainedModel,
    metrics: Mapping[str, Metric],
    run: Run,
    exclude_cols: Sequence[str] = (),
    report_names: Sequence[str] = (),
) -> RunResult:
    """Generate predictions for all raw rows and evaluate the labelled ones, per split if there is a split column."""
    output_df = trained_model.predict(df).drop(
        *exclude_cols, *trained_model.roles.features
    )
    label_col = trained_model.roles.label
    group_cols = [SPLIT] if SPLIT in output_df.columns else []
    if label_col not in output_df.columns:
        output_df = output_df.withColumn(
            label_col, F.lit(None).cast(output_df.schema[PREDICTION].dataType)
        )
    predictions_df = run.table("predictions").write(output_df, group_cols)
    run.note("predict", predictions_df)
    scores_df = run.table("metrics").write(
        score(predictions_df, label_col, metrics, group_cols)
    )
    run.note("evaluate", scores_df)
    reports = save_reports(run, report_names, predictions_df, label_col, group_cols)
    log_df, _ = run_in_parallel(
        run.spark,
        run.export_log,
        lambda: export_reports(
            {"metrics": scores_df, **reports}, run.location / "dashboard"
        ),
    )
    return RunResult(trained_model, predictions_df, scores_df, log_df, reports=reports)


def compare_on_holdout(
    df: DataFrame, plans: Mapping[str, ModelPlan], run: Run
) -> DataFrame:
    """Train several models on the same training split and rank them on the test split, breaking ties by name.

    All plans must have the same label and first metric. Saves each model's test predictions and exports a
    comparison table with ``model, n_train, n_test``, that metric and ``model_rank``.
    """
    train_df = df.where(in_split(TRAIN))
    test_df = df.where(in_split(TEST))
    first_plan = next(iter(plans.values()))
    label_col, (metric_name, metric) = first_plan.roles.label, next(
        iter(first_plan.metrics.items())
    )

    def fit_and_evaluate(name: str) -> DataFrame:
        plan = plans[name]
        predictions_df = plan.fit(train_df).predict(test_df).drop(*plan.roles.features)
        saved_df = Snapshots(run.location / "predictions" / name).write(predictions_df)
        metric_expr = metric.value(F.col(label_col), F.col(PREDICTION))
        return saved_df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("n_test"),
            metric_expr.alias(metric_name),
        )

    scores_df = union_all(parallel_map(run.spark, fit_and_evaluate, plans))
    metric_order = (
        F.desc_nulls_last(metric_name)
        if metric.higher_is_better
        else F.asc_nulls_last(metric_name)
    )
    ranked_df = scores_df.select(
        "model",
        F.lit(train_df.count()).cast("bigint").alias("n_train"),
        "n_test",
        metric_name,
        F.row_number().over(Window.orderBy(metric_order, "model")).alias("model_rank"),
    )
    comparison_df = run.table("comparison").write(ranked_df)
    export_reports({"comparison": comparison_df}, run.location / "dashboard")
    return comparison_df
