"""Queries that evaluate predictions from external models, using only the latest entry per run and row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import parallel_map, union_all
from tablemill.jobs import evaluation
from tablemill.jobs.dashboard import compare_models
from tablemill.jobs.evaluation import LABEL, RUN_ID, RUN_METRICS
from tablemill.jobs.saved_results import SavedResults
from tablemill.jobs.workspace import ALL_SPLITS
from tablemill.operators import metrics
from tablemill.operators.curves import threshold_curve
from tablemill.operators.metrics import PREDICTION
from tablemill.operators.splitting import SPLIT
from tablemill.plans.recipes import RING_CLASS_EDGES
from tablemill.queries.inputs import load_prediction_log
from tablemill.sources.storage import Location
from tablemill.sources.tables import Tables


def evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the metrics configured for each run. Unknown metrics and unknown runs are also reported."""
    return evaluation.run_evaluation_job(
        load_prediction_log(Tables(spark, sf_dir)),
        Location.scratch(spark, "evaluation"),
    )


def dashboard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the car models across their training folds and export the result for the dashboard."""
    log = load_prediction_log(Tables(spark, sf_dir), run_mode="training")
    return evaluation.run_dashboard_job(
        log, "cars", Location.scratch(spark, "dashboard")
    )


def metrics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the shellfish models across training folds, using each fold's mean ring count as the baseline."""
    log = load_prediction_log(Tables(spark, sf_dir), run_mode="training")
    return compare_models(log.errors_against_baseline("shellfish"))


def evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the external estimates as predictions of each machine's published performance."""
    machines = Tables(spark, sf_dir)["machines"]
    predictions = machines.dropna(subset="erp").select(
        "row_id", F.col("erp").alias(PREDICTION)
    )
    requested_metrics = metrics.named_metrics("rmse", "mae", "r2", "relative_deviation")
    return metrics.evaluate(machines, predictions, "row_id", "prp", requested_metrics)


def evaluate_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matched and unmatched predictions and labels for each run."""
    return load_prediction_log(Tables(spark, sf_dir)).alignment()


def evaluate_saved_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save co-bucketed labels and predictions, then evaluate each run per split and overall (``all``)."""
    log = load_prediction_log(Tables(spark, sf_dir))
    location = Location.scratch(spark, "results")

    def evaluate_dataset(dataset: str) -> DataFrame:
        saved = SavedResults.from_log(log, dataset, location / dataset)
        task_metrics = metrics.named_metrics(*RUN_METRICS[log.labels[dataset].task])
        return saved.score(task_metrics, [SPLIT]).unionByName(
            saved.score(task_metrics).withColumn(SPLIT, F.lit(ALL_SPLITS))
        )

    return union_all(parallel_map(spark, evaluate_dataset, log.labels))


def metric_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each shellfish run's ROC curve and exact AUC for the oldest class, scored by predicted ring count."""
    pairs = load_prediction_log(Tables(spark, sf_dir)).pairs("shellfish")
    return threshold_curve(
        pairs, PREDICTION, F.col(LABEL) > RING_CLASS_EDGES[-1], [RUN_ID]
    )


def metric_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and error rate for each car run and split."""
    return metrics.accuracy_table(
        load_prediction_log(Tables(spark, sf_dir)).pairs("cars"), LABEL, [RUN_ID, SPLIT]
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix for each car run, including zero-count cells."""
    return metrics.confusion_matrix(
        load_prediction_log(Tables(spark, sf_dir)).pairs("cars"), LABEL, [RUN_ID]
    )


def metric_precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each car run, exposing minority-class errors that accuracy hides."""
    return metrics.precision_recall(
        load_prediction_log(Tables(spark, sf_dir)).pairs("cars"), LABEL, [RUN_ID]
    )


def metric_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R squared for each shellfish run and split."""
    pairs = load_prediction_log(Tables(spark, sf_dir)).pairs("shellfish")
    return metrics.regression_table(pairs, LABEL, [RUN_ID, SPLIT])


def metric_relative_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative deviation of estimated from published machine performance, per vendor and overall."""
    machines = Tables(spark, sf_dir)["machines"].withColumnRenamed("erp", PREDICTION)
    return metrics.relative_deviation_table(machines, "prp", "vendor")
