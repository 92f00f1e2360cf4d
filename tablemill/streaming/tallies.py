"""Streaming aggregations that maintain small tables: daily accuracy, fitted statistics and monthly class counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import create_local_df, materialize, union_all
from tablemill.functions.numeric import count_missing
from tablemill.jobs.evaluation import LABEL, ROW_ID, RUN_ID
from tablemill.models.base import Roles
from tablemill.models.baselines import ConstantModel
from tablemill.operators.missing import build_mean_fill
from tablemill.operators.preparation import FittedPreparation
from tablemill.operators.profiles import unpivot_numeric
from tablemill.operators.scaling import build_range_normalizer
from tablemill.plans.model_plan import TrainedModel
from tablemill.primitives.counts import VALUE
from tablemill.primitives.moments import ColumnSummary, summary_of
from tablemill.sources.storage import Location
from tablemill.streaming.feed import (
    SMALL_STATE_CONF,
    ROCKSDB_STATE_CONF,
    BatchVersionedTable,
    StreamJob,
    deduplicate_stream,
)


class DailyAccuracyStream(StreamJob):
    """Tracks the accuracy of the given classification runs by scoring date.

    Each prediction is counted once under its scoring date, however late it arrives. ``labels`` must have
    ``row_id`` and ``label`` columns.
    """

    settings = ROCKSDB_STATE_CONF
    _COUNTS = ("n_entries", "n_labelled", "n_correct")

    def __init__(self, location: Location, runs: DataFrame, labels: DataFrame):
        super().__init__(location)
        self.runs = runs.select(RUN_ID)
        self.labels = labels.select(ROW_ID, LABEL)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.daily = BatchVersionedTable(
            location / "daily",
            f"run_id bigint, day date, {counts_ddl}, accuracy double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = F.col("scored_at").cast("date").alias("day")
        tracked_df = stream_df.join(self.runs, RUN_ID, "left_semi")
        return deduplicate_stream(
            tracked_df.select("entry_id", RUN_ID, day, ROW_ID, "predicted_class"),
            "entry_id",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that repeatedly scored rows don't skew the join. Materializing measures the batch size,
        # so a small batch can be broadcast instead of shuffling all labels.
        batch_counts = materialize(
            batch_df.groupBy(RUN_ID, "day", ROW_ID, "predicted_class").count()
        )
        count_col = F.col("count")
        labelled_df = self.labels.dropna(subset=LABEL).join(
            batch_counts.for_join(), ROW_ID
        )
        metric_cols = {
            "n_labelled": count_col,
            "n_correct": F.when(F.col(LABEL) == F.col("predicted_class"), count_col),
        }

        def upsert(existing_df: DataFrame) -> DataFrame:
            counts_df = union_all(
                [
                    existing_df,
                    batch_counts.rows.withColumn("n_entries", count_col),
                    labelled_df.withColumns(metric_cols),
                ]
            )
            totals_df = counts_df.groupBy(RUN_ID, "day").agg(
                *[F.sum(name).alias(name) for name in self._COUNTS]
            )
            return totals_df.fillna(0).withColumn(
                "accuracy", F.try_divide("n_correct", "n_labelled")
            )

        self.daily.update(batch_id, upsert)


class RunningSummaryStream(StreamJob):
    """Maintains statistics for mean imputation, scaling and the baseline regressor without rescanning history.

    The state store holds one set of mergeable moments per column, and every batch exports them.
    """

    output_mode = "complete"
    settings = SMALL_STATE_CONF
    _SCHEMA = (
        "field_name string, n_values bigint, n_missing bigint, min_value double, max_value double, "
        "mean double, sd double"
    )

    def __init__(self, location: Location, columns: Sequence[str]):
        super().__init__(location)
        self.columns = columns
        self.exported = BatchVersionedTable(location / "state", self._SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        summary_df = (
            unpivot_numeric(stream_df, self.columns)
            .groupBy("field_name")
            .agg(
                summary_of(VALUE).alias("summary"),
                F.count_if(F.col(VALUE).isNull()).alias("n_missing"),
            )
        )
        stat_cols = [
            f"summary.{name}" for name in ("min_value", "max_value", "mean", "sd")
        ]
        return summary_df.select(
            "field_name", "summary.n_values", "n_missing", *stat_cols
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.exported.update(batch_id, lambda _: batch_df)

    def state(self) -> DataFrame:
        """Return the latest exported statistics, with one row per column even if no data has arrived."""
        fields_df = create_local_df(
            self.location.spark, [(name,) for name in self.columns], "field_name string"
        )
        return fields_df.join(self.exported.read(), "field_name", "left").fillna(
            0, ["n_values", "n_missing"]
        )

    def summaries(self) -> dict[str, ColumnSummary]:
        """Return summaries of all processed rows, matching :func:`~tablemill.primitives.moments.summarize`."""
        return {
            name: ColumnSummary(*values)
            for name, *values in self.state().drop("n_missing").collect()
        }

    def current_model(self, label: str) -> TrainedModel:
        """Build a mean baseline regressor for ``label`` from the current statistics.

        The remaining columns are preprocessed with mean imputation and min-max scaling.
        """
        feature_stats = self.summaries()
        baseline = ConstantModel(label, "mean", feature_stats.pop(label).mean, "double")
        steps = {
            "impute": build_mean_fill(feature_stats),
            "normalize": build_range_normalizer(feature_stats),
        }
        return TrainedModel(
            {}, Roles(list(feature_stats), label), FittedPreparation(steps), baseline
        )


class MonthlyClassStream(StreamJob):
    """Counts incoming rows by month and class. ``classes`` maps each count column name to its label value."""

    output_mode = "update"
    settings = SMALL_STATE_CONF

    def __init__(
        self,
        location: Location,
        label: str,
        classes: Mapping[str, Any],
        features: Sequence[str],
    ):
        super().__init__(location)
        self.label = label
        self.classes = classes
        self.features = features
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("n_rows", *classes, "n_incomplete")
        )
        self.monthly = BatchVersionedTable(
            location / "monthly", f"month date, {counts_ddl}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            F.trunc(F.col("recorded_at").cast("date"), "month").alias("month")
        ).agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col(self.label) == value).alias(name)
                for name, value in self.classes.items()
            ],
            F.count_if(count_missing(stream_df, self.features) > 0).alias(
                "n_incomplete"
            ),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals for the months that changed. Counts never decrease, so the maximum is the latest."""
        latest_counts = [
            F.max(name).alias(name) for name in batch_df.columns if name != "month"
        ]
        self.monthly.update(
            batch_id,
            lambda existing_df: batch_df.unionByName(existing_df)
            .groupBy("month")
            .agg(*latest_counts),
        )

    def history(self) -> DataFrame:
        """Return monthly counts with the cumulative ``total_rows`` and ``majority`` class (first class on ties)."""
        cumulative_window = Window.orderBy("month")
        running_totals = [F.sum(name).over(cumulative_window) for name in self.classes]
        max_total = F.greatest(*running_totals, F.lit(1))
        majority = F.coalesce(
            *[
                F.when(total == max_total, value)
                for total, value in zip(running_totals, self.classes.values())
            ]
        )
        return self.monthly.read().withColumns(
            {
                "total_rows": F.sum("n_rows").over(cumulative_window),
                "majority": majority,
            }
        )
