"""Walk-forward retraining: one model version per period, trained on earlier periods and evaluated on that one."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import FitError
from tablemill.execution import (
    collect_at_most,
    parallel_map,
    create_local_df,
    union_all,
)
from tablemill.jobs.workspace import Run
from tablemill.operators.metrics import build_metric_columns
from tablemill.plans.model_plan import ModelPlan, TrainedModel
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Snapshots

MAX_PERIODS = 1000
VERSION_COLUMN = "model_version"


def retrain_by_period(
    df: DataFrame, period_col: str, plan: ModelPlan, run: Run, model_store: Snapshots
) -> DataFrame:
    """For each value of ``period_col``, train on all earlier periods, export the model, and test it on that period.

    Predictions and metrics are saved with their ``model_version``. Returns the metrics with ``n_train`` and
    ``n_test``; version and metrics are null where no model can be fitted on the earlier rows. Rows with a null period
    are dropped. The input is written once, partitioned by period, so each fit and test reads only the files it needs.
    """
    spark = df.sparkSession
    df = run.table("periods").write(df.dropna(subset=period_col), [period_col])
    period_counts = sorted(
        collect_at_most(df.groupBy(period_col).count(), MAX_PERIODS, "periods")
    )
    periods = [period for period, _ in period_counts]
    row_counts = [count for _, count in period_counts]

    def fit_before(period: object) -> TrainedModel | None:
        try:
            return plan.fit(df.where(F.col(period_col) < period))
        except FitError:
            return None

    versions = [
        model and save_state(model, model_store)
        for model in parallel_map(spark, fit_before, periods)
    ]
    schema = f"{period_col} {dict(df.dtypes)[period_col]}, {VERSION_COLUMN} int, n_train bigint, n_test bigint"
    summary_df = create_local_df(
        spark,
        zip(periods, versions, accumulate(row_counts, initial=0), row_counts),
        schema,
    )
    prediction_dfs = [
        load_state(model_store, version)
        .predict(df.where(F.col(period_col) == period))
        .withColumn(VERSION_COLUMN, F.lit(version))
        for period, version in zip(periods, versions)
        if version
    ]
    if not prediction_dfs:
        return run.table("metrics").write(
            summary_df.withColumns(
                dict.fromkeys(plan.metrics, F.lit(None).cast("double"))
            )
        )
    predictions_df = run.table("predictions").write(
        union_all(prediction_dfs).drop(*plan.roles.features), [VERSION_COLUMN]
    )
    scores_df = predictions_df.groupBy(VERSION_COLUMN).agg(
        *build_metric_columns(plan.metrics, plan.roles.label)
    )
    return run.table("metrics").write(
        summary_df.join(scores_df, VERSION_COLUMN, "left")
    )
