"""Build and export report tables for dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import parallel_map
from tablemill.jobs.workspace import ALL_SPLITS, Workspace
from tablemill.operators.metrics import METRICS, Metric
from tablemill.operators.splitting import SPLIT, TEST, VALIDATION, in_split
from tablemill.sources.catalog import validate_choice
from tablemill.sources.storage import Location, Snapshots

FORMATS = ("csv", "json")
BASELINE_MODEL = "null_model"
_RANKING_DECIMALS = 9
_RUN_RANKING_DECIMALS = 6


def export_reports(
    reports: Mapping[str, DataFrame],
    location: Location,
    formats: Sequence[str] = FORMATS,
) -> None:
    """Write each report in each format to ``<location>/<report>/<format>``, overwriting any previous export."""

    def export_report(target: tuple[str, str]) -> None:
        name, file_format = target
        Snapshots(location / name / file_format).write(
            reports[name], file_format=file_format
        )

    parallel_map(
        location.spark,
        export_report,
        [(name, file_format) for name in reports for file_format in formats],
    )


def read_report(location: Location, name: str, file_format: str) -> DataFrame:
    return Snapshots(location / name / file_format).read()


def compare_models(
    results_df: DataFrame, metrics: Mapping[str, Metric] = METRICS
) -> DataFrame:
    """Aggregate per-run or per-fold rows of ``model_name, metric, metric_value, baseline`` by model and metric.

    Returns ``n_runs``, the ``mean``, ``sd``, ``min`` and ``max`` of the value, the ``gain`` over the mean
    baseline, and ``model_rank``. A positive gain and a low rank are better regardless of the metric's
    direction. Ranking is dense, so tied models share a rank.
    """
    maximized_metrics = [
        name for name, metric in metrics.items() if metric.higher_is_better
    ]
    direction = F.when(F.col("metric").isin(*maximized_metrics), 1).otherwise(-1)
    value = F.col("metric_value")
    summary_df = results_df.groupBy("model_name", "metric").agg(
        F.count(value).alias("n_runs"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (direction * (F.avg(value) - F.avg("baseline"))).alias("gain"),
    )
    rank_window = Window.partitionBy("metric").orderBy(
        (direction * F.round("mean", _RANKING_DECIMALS)).desc()
    )
    return summary_df.withColumn("model_rank", F.dense_rank().over(rank_window))


def workspace_dashboard(workspace: Workspace, metric: str) -> DataFrame:
    """Compare all training runs in a workspace that recorded ``metric``, using only their saved metrics and logs.

    Returns one row per run with its logged ``n_loaded`` and ``n_kept`` (audited runs only), ``n_train``, the validation
    and test metric, the validation ``gain`` over the dataset's best null model, and ``model_rank`` within the dataset,
    with ties broken by name. The comparison and the logs are exported to the workspace's ``dashboard`` directory.
    """
    validate_choice(metric, METRICS, "metric")
    logs_df = workspace.logs.read()
    validation_column = f"{VALIDATION}_{metric}"
    value = F.col("metric_value")
    metric_aggs = [
        F.max(F.when(in_split(split), value)).alias(f"{split}_{metric}")
        for split in (VALIDATION, TEST)
    ]
    by_run = (
        workspace.metrics.read()
        .where(F.col("metric") == metric)
        .groupBy("run_id", "dataset", "model_name")
    )
    count_aggs = [
        F.max(F.when(F.col("stage") == stage, F.col("n_rows"))).alias(name)
        for name, stage in (
            ("n_loaded", "load"),
            ("n_kept", "keep"),
            ("n_train", "train"),
        )
    ]
    row_counts_df = (
        logs_df.where(F.col(SPLIT) == ALL_SPLITS).groupBy("run_id").agg(*count_aggs)
    )

    score = F.col(validation_column) * (1 if METRICS[metric].higher_is_better else -1)
    dataset_window = Window.partitionBy("dataset")
    baseline = F.max(F.when(F.col("model_name") == BASELINE_MODEL, score)).over(
        dataset_window
    )
    rank_window = dataset_window.orderBy(
        F.round(score, _RUN_RANKING_DECIMALS).desc_nulls_last(), "model_name", "run_id"
    )
    ranking_columns = {
        "gain": score - baseline,
        "model_rank": F.row_number().over(rank_window),
    }
    location = workspace.root / "dashboard"
    comparison_df = (
        by_run.agg(*metric_aggs)
        .join(row_counts_df, "run_id", "left")
        .withColumns(ranking_columns)
    )
    export_reports({"comparison": comparison_df, "logs": logs_df}, location)
    return read_report(location, "comparison", "json")
