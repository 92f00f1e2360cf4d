"""Storage layout for the outputs of each run.

::

    <root>/models/<dataset>/<model name>/   exported models, one version per training run
    <root>/runs/<run id>/<table>/           prepared rows, quarantine, predictions, metrics, dashboard
    <root>/logs/run_id=<run id>/            log table shared by all runs
    <root>/metrics/run_id=<run id>/         metrics table shared by all training runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import create_local_df, union_all
from tablemill.operators.preparation import LOG_SCHEMA
from tablemill.operators.splitting import SPLIT
from tablemill.sources.storage import Location, PartitionedTable, Snapshots

ALL_SPLITS = "all"

_METRICS_SCHEMA = "run_id string, dataset string, model_name string, split string, metric string, n_pairs bigint, metric_value double"


class Workspace:
    def __init__(self, root: Location):
        self.root = root
        self.logs = PartitionedTable(
            root / "logs", f"run_id string, {LOG_SCHEMA}", ["run_id"]
        )
        self.metrics = PartitionedTable(root / "metrics", _METRICS_SCHEMA, ["run_id"])

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Workspace:
        return cls(Location(spark, path))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared directory."""
        return cls(Location.scratch(spark, "workspace"))

    def model(self, dataset: str, model_name: str) -> Snapshots:
        return Snapshots(self.root / "models" / dataset / model_name)

    def run(self, run_id: str) -> Run:
        return Run(self, run_id)


class Run:
    """The tables and log of a single run."""

    def __init__(self, workspace: Workspace, run_id: str):
        self.workspace, self.run_id = workspace, run_id
        self.location = workspace.root / "runs" / run_id
        self.spark = self.location.spark
        self._noted: list[tuple[str, DataFrame | None]] = []

    def table(self, name: str) -> Snapshots:
        return Snapshots(self.location / name)

    def note(
        self, stage: str, df: DataFrame | None = None, counted_in: str | None = None
    ) -> None:
        """Record a completed stage and the saved DataFrame it produced or consumed, for :meth:`export_log`.

        If ``df`` is pre-aggregated, ``counted_in`` names the column that holds its row counts.
        """
        if df is not None:
            split = F.col(SPLIT) if SPLIT in df.columns else F.lit(ALL_SPLITS)
            df = df.select(split, counted_in or F.lit(1))
        self._noted.append((stage, df))

    def export_log(self) -> DataFrame:
        """Log the recorded stages with their row counts, per split and for ``all``.

        All counts are computed in a single job, from file footers.
        """
        stages = [
            (step, stage, ALL_SPLITS, 0)
            for step, (stage, _) in enumerate(self._noted, start=1)
        ]
        stage_dfs = [
            create_local_df(
                self.spark,
                stages,
                "step int, stage string, split string, n_rows bigint",
            )
        ]
        for step, (stage, df) in enumerate(self._noted, start=1):
            if df is not None:
                stage_dfs.append(
                    df.select(F.lit(step), F.lit(stage), "*").toDF(
                        *stage_dfs[0].columns
                    )
                )

        def sum_row_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("step", "stage", SPLIT).agg(
                F.sum("n_rows").alias("n_rows")
            )

        rollup_splits = F.explode(F.array_distinct(F.array(SPLIT, F.lit(ALL_SPLITS))))
        entries_df = sum_row_counts(
            sum_row_counts(union_all(stage_dfs)).withColumn(SPLIT, rollup_splits)
        )
        return self.write_log(
            entries_df.withColumn("n_null_cells", F.lit(None).cast("bigint"))
        )

    def write_log(self, entries_df: DataFrame) -> DataFrame:
        """Overwrite this run's partition of the shared log and read it back."""
        self.workspace.logs.replace_partitions(
            entries_df.withColumn("run_id", F.lit(self.run_id))
        )
        return self.log()

    def log(self) -> DataFrame:
        """Return this run's entries from the shared log."""
        return (
            self.workspace.logs.read()
            .where(F.col("run_id") == self.run_id)
            .drop("run_id")
        )
