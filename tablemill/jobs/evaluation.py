"""Evaluate logged predictions from external models, using only the labels and predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, materialize, run_in_parallel, union_all
from tablemill.functions.numeric import all_finite
from tablemill.jobs.dashboard import compare_models, export_reports, read_report
from tablemill.operators.metrics import PREDICTION, build_metric_columns, named_metrics
from tablemill.sources.catalog import CLASSIFICATION, REGRESSION
from tablemill.sources.storage import Location, PartitionedTable, Snapshots

RUN_ID, ROW_ID = "run_id", "row_id"
LABEL = "label"
PREDICTED_COLUMN = {CLASSIFICATION: "predicted_class", REGRESSION: "predicted_value"}
RUN_METRICS = {
    CLASSIFICATION: ("accuracy", "error_rate"),
    REGRESSION: ("mse", "rmse", "mae"),
}


@dataclass(frozen=True)
class Labels:
    """A dataset's task type and its ground-truth rows, each with a unique ``row_id`` and a ``label``."""

    task: str
    rows: DataFrame


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each run and row. Using an aggregation lets hot keys be combined map-side."""
    value_columns = [
        name for name in entries_df.columns if name not in (RUN_ID, ROW_ID)
    ]
    latest_df = entries_df.groupBy(RUN_ID, ROW_ID).agg(
        *[F.max_by(name, "entry_id").alias(name) for name in value_columns]
    )
    return latest_df.select(entries_df.columns)


@dataclass(frozen=True)
class PredictionLog:
    """Logged prediction ``entries``, the configs of the ``runs`` that produced them, and each dataset's labels.

    Entries are deduplicated by run and row before being joined to the labels. Each row then has at most one
    entry per run, so skew in the log doesn't affect the join.
    """

    entries: DataFrame
    runs: DataFrame
    labels: Mapping[str, Labels]

    def runs_on(self, *datasets: str) -> DataFrame:
        return self.runs.where(F.col("dataset").isin(*datasets))

    def entries_on(self, dataset: str) -> DataFrame:
        return self.entries.join(self.runs_on(dataset), RUN_ID, "left_semi")

    def newest(self, dataset: str) -> DataFrame:
        """Return the latest ``prediction`` for each ``run_id`` and ``row_id`` in a dataset."""
        prediction = F.col(PREDICTED_COLUMN[self.labels[dataset].task]).alias(
            PREDICTION
        )
        return get_latest_entries(self.entries_on(dataset)).select(
            RUN_ID, ROW_ID, prediction
        )

    def pairs(self, dataset: str) -> DataFrame:
        """Join each run's latest predictions to the dataset's labelled rows, giving label-prediction pairs."""
        return self.newest(dataset).join(
            self.labels[dataset].rows.where(F.col(LABEL).isNotNull()), ROW_ID
        )

    def alignment(self) -> DataFrame:
        """Reconcile scored rows against the labels for each run on a known dataset.

        ``n_matched``, ``n_unlabelled`` and ``n_unknown`` count scored rows that have a label, have a null label, or
        aren't in the dataset. ``n_unscored`` counts labelled rows that weren't scored, and ``n_superseded`` counts
        entries replaced by a later one.
        """
        runs_df = self.runs_on(*self.labels).select(RUN_ID, "dataset")
        is_labelled = F.col("labelled")
        label_status_df = union_all(
            labels.rows.select(
                F.lit(name).alias("dataset"),
                ROW_ID,
                F.col(LABEL).isNotNull().alias("labelled"),
            )
            for name, labels in self.labels.items()
        )
        by_run_and_row = self.entries.join(runs_df, RUN_ID).groupBy(
            RUN_ID, "dataset", ROW_ID
        )
        scored_df = by_run_and_row.agg(F.count_distinct("entry_id").alias("n_entries"))
        counts_df = (
            union_all(
                [scored_df.join(label_status_df, [ROW_ID, "dataset"], "left"), runs_df]
            )
            .groupBy(RUN_ID, "dataset")
            .agg(
                F.count_if(is_labelled).alias("n_matched"),
                F.count_if(~is_labelled).alias("n_unlabelled"),
                (F.count(ROW_ID) - F.count(is_labelled)).alias("n_unknown"),
                F.sum(F.col("n_entries") - 1).alias("n_superseded"),
            )
        )
        totals_df = label_status_df.groupBy("dataset").agg(
            F.count_if(is_labelled).alias("n_labelled")
        )
        n_unscored = (F.col("n_labelled") - F.col("n_matched")).alias("n_unscored")
        joined_df = counts_df.join(totals_df, "dataset", "left").fillna(0)
        return joined_df.select(
            RUN_ID, "n_matched", "n_unlabelled", "n_unknown", n_unscored, "n_superseded"
        )

    def requested_metrics(
        self, supported_metrics: Mapping[str, Sequence[str]] = RUN_METRICS
    ) -> DataFrame:
        """Return ``metric, n_pairs, metric_value`` for each run and each distinct name in its ``metric_names``.

        Both values are null for a metric that the run's task doesn't support; a run without pairs gets 0 and null.
        The log is scanned once for all datasets. Each dataset has its own label column to preserve the label type.
        """
        label_dfs, metric_structs = [], []
        for index, (dataset, labels) in enumerate(self.labels.items()):
            label_columns = {"dataset": F.lit(dataset), f"label_{index}": F.col(LABEL)}
            label_dfs.append(
                labels.rows.dropna(subset=LABEL)
                .withColumns(label_columns)
                .select(ROW_ID, *label_columns)
            )
            pair = F.col(f"label_{index}"), F.col(PREDICTED_COLUMN[labels.task])
            for name, metric in named_metrics(*supported_metrics[labels.task]).items():
                metric_structs.append(
                    F.struct(
                        F.lit(dataset),
                        F.lit(name),
                        metric.n_pairs(*pair),
                        metric.value(*pair),
                    )
                )

        runs_df = self.runs_on(*self.labels).select(RUN_ID, "dataset")
        pairs_df = (
            get_latest_entries(self.entries)
            .join(runs_df, RUN_ID)
            .join(union_all(label_dfs), [ROW_ID, "dataset"])
        )
        per_run_df = (
            union_all([pairs_df, runs_df])
            .groupBy(RUN_ID, "dataset")
            .agg(F.array(metric_structs).alias("results"))
        )
        exploded_df = per_run_df.select(
            "*",
            F.inline("results").alias(
                "offered_for", "metric", "n_pairs", "metric_value"
            ),
        )
        metrics_df = exploded_df.where("offered_for = dataset").select(
            RUN_ID, "metric", "n_pairs", "metric_value"
        )
        metric_name = F.explode(F.array_distinct(F.array_compact("metric_names")))
        return self.runs.select(RUN_ID, metric_name.alias("metric")).join(
            metrics_df, [RUN_ID, "metric"], "left"
        )

    def unknown_runs(self) -> DataFrame:
        """Return ``run_id`` and ``n_entries`` for runs that have entries but no config."""
        unmatched_df = self.entries.join(self.runs, RUN_ID, "left_anti")
        return unmatched_df.groupBy(RUN_ID).agg(
            F.count_distinct("entry_id").alias("n_entries")
        )

    def accuracy_against_baseline(self, dataset: str) -> DataFrame:
        """Return ``model_name``, ``accuracy`` and the majority-class ``baseline`` for each run with pairs."""
        n_pairs = F.col("n_pairs")
        per_label_df = (
            self.pairs(dataset)
            .groupBy(RUN_ID, LABEL)
            .agg(
                F.count("*").alias("n_pairs"),
                F.count_if(F.col(LABEL) == F.col(PREDICTION)).alias("hits"),
            )
        )
        per_run_df = per_label_df.groupBy(RUN_ID).agg(
            (F.sum("hits") / F.sum(n_pairs)).alias("accuracy"),
            (F.max(n_pairs) / F.sum(n_pairs)).alias("baseline"),
        )
        return self.runs.select(RUN_ID, "model_name").join(per_run_df, RUN_ID)

    def errors_against_baseline(self, dataset: str) -> DataFrame:
        """Return ``model_name``, ``metric_value`` and ``baseline`` per run with pairs and ``metric`` (mse or rmse).

        The baseline is the error from always predicting the mean label of the run's own pairs.
        """
        valid_df = self.pairs(dataset).where(all_finite([LABEL, PREDICTION]))
        error_aggs = *build_metric_columns(named_metrics("mse"), LABEL), F.var_pop(
            LABEL
        ).alias("var")
        per_run_df = valid_df.groupBy(RUN_ID).agg(*error_aggs)
        unpivot = F.expr(
            "stack(2, 'mse', mse, var, 'rmse', sqrt(mse), sqrt(var)) AS (metric, metric_value, baseline)"
        )
        return self.runs.select(RUN_ID, "model_name").join(
            per_run_df.select(RUN_ID, unpivot), RUN_ID
        )


def run_evaluation_job(log: PredictionLog, location: Location) -> DataFrame:
    """Write each run's requested ``metrics``, along with the ``unknown_metrics`` and ``unknown_runs`` reports."""
    metrics_df, _ = run_in_parallel(
        location.spark,
        lambda: Snapshots(location / "metrics").write(
            log.requested_metrics(), [RUN_ID]
        ),
        lambda: Snapshots(location / "unknown_runs").write(log.unknown_runs()),
    )
    unknown_metrics_df = metrics_df.where(F.col("n_pairs").isNull()).select(
        RUN_ID, "metric"
    )
    Snapshots(location / "unknown_metrics").write(unknown_metrics_df)
    return metrics_df


def run_dashboard_job(
    log: PredictionLog, dataset: str, location: Location
) -> DataFrame:
    """Export per-run accuracy and a model comparison for a dataset."""
    per_run_df = checkpoint(log.accuracy_against_baseline(dataset))
    results_df = per_run_df.withColumns(
        {"metric": F.lit("accuracy"), "metric_value": F.col("accuracy")}
    )
    column_renames = {
        statistic: f"{statistic}_accuracy" for statistic in ("mean", "sd", "min", "max")
    }
    comparison_df = (
        compare_models(results_df).drop("metric").withColumnsRenamed(column_renames)
    )
    export_reports({"runs": per_run_df, "comparison": comparison_df}, location)
    return read_report(location, "comparison", "json")


class ResultArchive:
    """Saved predictions and their summary, both partitioned by run.

    Re-exporting a run overwrites only that run's partitions.
    """

    _SUMMARY = (
        "run_id bigint, export_no int, n_entries bigint, n_row_ids bigint, n_empty bigint, "
        "last_scored_at timestamp_ntz"
    )

    def __init__(self, location: Location, entry_schema: str):
        self.predictions = PartitionedTable(
            location / "predictions", f"{entry_schema}, export_no int", [RUN_ID]
        )
        self.summary = PartitionedTable(location / "summary", self._SUMMARY, [RUN_ID])

    def export(self, entries_df: DataFrame, export_no: int) -> None:
        """Overwrite the partitions of the runs in ``entries_df``, then rebuild their summaries from the saved data."""
        self.predictions.replace_partitions(
            entries_df.withColumn("export_no", F.lit(export_no))
        )
        exported_runs = materialize(entries_df.select(RUN_ID).distinct())
        saved_df = self.predictions.read().join(
            exported_runs.for_join(), RUN_ID, "left_semi"
        )
        is_empty = F.col("predicted_class").isNull() & F.col("predicted_value").isNull()
        self.summary.replace_partitions(
            saved_df.groupBy(RUN_ID, "export_no").agg(
                F.count("*").alias("n_entries"),
                F.count_distinct(ROW_ID).alias("n_row_ids"),
                F.count_if(is_empty).alias("n_empty"),
                F.max("scored_at").alias("last_scored_at"),
            )
        )
