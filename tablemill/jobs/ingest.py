"""Ingest raw input into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import (
    cached,
    checkpoint,
    parallel_map,
    run_in_parallel,
    spread,
    union_all,
)
from tablemill.functions.categorical import level_index
from tablemill.functions.numeric import count_missing
from tablemill.sources import delimited, grids
from tablemill.sources.catalog import Catalog, DatasetSpec
from tablemill.sources.delimited import LINE_KEY
from tablemill.sources.storage import Location, PartitionedTable, Snapshots

BATCH_ID = "batch_id"
_QUARANTINE_PARTITION = -1


class StagedLines:
    """Deduplicated lines, validated once and staged in shared scratch storage, partitioned by dataset."""

    def __init__(self, lines: DataFrame, catalog: Catalog):
        self._datasets = [spec.name for spec in catalog]
        dataset_index = F.when(
            F.col("outcome") == delimited.ACCEPTED,
            level_index(F.col("dataset"), self._datasets),
        )
        routed_df = delimited.classify_lines(lines.distinct(), catalog).withColumn(
            "route", F.coalesce(dataset_index, F.lit(_QUARANTINE_PARTITION))
        )
        self._rows = Snapshots(Location.scratch(lines.sparkSession, "lines")).write(
            routed_df, ["route"]
        )

    def records(self, spec: DatasetSpec) -> DataFrame:
        return delimited.records(
            self._rows.where(F.col("route") == self._datasets.index(spec.name)), spec
        )

    def set_aside(self) -> DataFrame:
        return self._rows.where(F.col("route") == _QUARANTINE_PARTITION).drop("route")


class LineStore:
    """One typed table per dataset plus a quarantine table. Each loaded line is stored in exactly one of them.

    Populate the store with :meth:`load`, or with :meth:`load_batch` if ``streamed`` is set.
    """

    def __init__(self, location: Location, catalog: Catalog, streamed: bool = False):
        self.location = location
        self.catalog = catalog
        self.streamed = streamed
        self.quarantine = self._table(location / "quarantine", delimited.REJECT_SCHEMA)

    def _table(self, location: Location, schema: str) -> PartitionedTable:
        if self.streamed:
            return PartitionedTable(
                location, f"{schema}, {BATCH_ID} bigint", [BATCH_ID]
            )
        return PartitionedTable(location, schema)

    def records(self, dataset: str) -> PartitionedTable:
        return self._table(
            self.location / "datasets" / dataset,
            delimited.record_schema(self.catalog[dataset]),
        )

    def load(self, lines: DataFrame) -> None:
        """Append lines that are not already stored. Idempotent, so a failed load can be completed by retrying."""
        staged = StagedLines(lines, self.catalog)
        self._distribute(
            staged.records,
            staged.set_aside(),
            partial(PartitionedTable.append_new, key=LINE_KEY),
        )

    def load_batch(self, new_lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of lines known to be new. Replaying a batch overwrites its partition."""

        def overwrite_batch(table: PartitionedTable, df: DataFrame) -> None:
            table.replace_partitions(df.withColumn(BATCH_ID, F.lit(batch_id)))

        # Sort by dataset so that each writer can skip the cached column batches of the other datasets.
        with cached(
            delimited.classify_lines(
                new_lines.sortWithinPartitions("dataset"), self.catalog
            )
        ) as classified_df:
            self._distribute(
                partial(delimited.records, classified_df),
                delimited.set_aside(classified_df),
                overwrite_batch,
            )

    def _distribute(
        self,
        get_records: Callable[[DatasetSpec], DataFrame],
        rejected_df: DataFrame,
        write_fn: Callable[[PartitionedTable, DataFrame], None],
    ) -> None:
        outputs = [
            (self.records(spec.name), get_records(spec)) for spec in self.catalog
        ]
        parallel_map(
            self.location.spark,
            lambda output: write_fn(*output),
            [*outputs, (self.quarantine, rejected_df)],
        )

    def ledger(self) -> DataFrame:
        """Return every stored line with its ``outcome``, plus ``labelled`` and ``n_null_cells`` for accepted records."""
        dfs = [self.quarantine.read().drop("line_text")]
        for spec in self.catalog:
            records_df = self.records(spec.name).read()
            audit_exprs = {
                "dataset": F.lit(spec.name),
                "outcome": F.lit(delimited.ACCEPTED),
                "labelled": F.col(spec.label).isNotNull(),
                "n_null_cells": count_missing(records_df, spec.names()),
            }
            lineage_cols = records_df.drop(*spec.names()).columns
            dfs.append(
                records_df.select(
                    *lineage_cols,
                    *[expr.alias(name) for name, expr in audit_exprs.items()],
                )
            )
        return union_all(dfs)

    def account_by_file(self) -> DataFrame:
        """Return ``n_lines`` and ``first_line_no`` per ``dataset``, ``file_name`` and ``outcome``."""
        return (
            self.ledger()
            .groupBy("dataset", "file_name", "outcome")
            .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        )

    def account_by_month(self) -> DataFrame:
        """Return ``n_lines, n_records, n_labelled, n_null_cells`` per ``dataset`` and ``month`` of ``recorded_at``."""
        return (
            self.ledger()
            .groupBy(
                "dataset",
                F.trunc(F.col("recorded_at").cast("date"), "month").alias("month"),
            )
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(F.col("outcome") == delimited.ACCEPTED).alias("n_records"),
                F.count_if("labelled").alias("n_labelled"),
                F.coalesce(F.sum("n_null_cells"), F.lit(0)).alias("n_null_cells"),
            )
        )


def ingest_grids(files_df: DataFrame, location: Location) -> DataFrame:
    """Write valid grid files to ``cells`` and invalid ones to ``quarantine``; save and return a ``report`` of all files."""
    validated_df = checkpoint(grids.validate_grids(spread(files_df)))
    is_valid = F.col("status") == grids.STATUS_OK
    rejected_df = validated_df.where(~is_valid).select(
        "file_name", "file_text", "status"
    )
    report_df, *_ = run_in_parallel(
        location.spark,
        lambda: Snapshots(location / "report").write(
            grids.summarize_grids(validated_df)
        ),
        lambda: Snapshots(location / "cells").write(
            grids.explode_grid_cells(validated_df.where(is_valid))
        ),
        lambda: Snapshots(location / "quarantine").write(rejected_df),
    )
    return report_df
