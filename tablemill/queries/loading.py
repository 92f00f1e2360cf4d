"""Queries that ingest raw files and merge updates into the stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.execution import checkpoint, spread
from tablemill.jobs.ingest import LineStore, ingest_grids
from tablemill.jobs.maintenance import RevisedTable, UpsertedTable
from tablemill.operators.merging import RevisionRules
from tablemill.sources import delimited, grids
from tablemill.sources.storage import Location, Snapshots
from tablemill.sources.tables import BIOPSY_SCORES, Tables


def scan_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw fire records into typed rows. Headers and malformed lines are quarantined with a rejection reason."""
    tables = Tables(spark, sf_dir)
    spec = tables.catalog["fires"]
    classified_lines = checkpoint(
        delimited.get_dataset_lines(tables["raw_lines"], spec)
    )
    Snapshots(Location.scratch(spark, "quarantine")).write(
        delimited.set_aside(classified_lines)
    )
    return delimited.records(classified_lines, spec).select("line_id", *spec.names())


def scan_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the machines dataset to record name, feature vector and label using its configured column roles."""
    tables = Tables(spark, sf_dir)
    return tables.catalog["machines"].project(tables.open_dataset("machines"), "row_id")


def scan_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode track files that match their declared dimensions into one row per cell, and report the rejected files."""
    validated_grids = grids.validate_grids(spread(Tables(spark, sf_dir)["track_files"]))
    rejected_files = validated_grids.where(~grids.has_declared_size()).select(
        "file_name", "status"
    )
    Snapshots(Location.scratch(spark, "unusable-grids")).write(rejected_files)
    return grids.explode_grid_cells(validated_grids.where(grids.has_declared_size()))


def ingest_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all raw lines into typed and quarantine tables, then summarize per-file outcomes from those tables."""
    tables = Tables(spark, sf_dir)
    store = LineStore(Location.scratch(spark, "lines"), tables.catalog)
    store.load(tables["raw_lines"])
    return store.account_by_file()


def ingest_track_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid track files as grid cells, quarantine invalid files, and return a per-file report."""
    return ingest_grids(
        Tables(spark, sf_dir)["track_files"], Location.scratch(spark, "tracks")
    )


def merge_biopsy_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all updates and deletes into the biopsies table and return it with a changed-field count per row."""
    tables = Tables(spark, sf_dir)
    target_table = RevisedTable(
        Location.scratch(spark, "biopsies"),
        RevisionRules("sample_code", (*BIOPSY_SCORES, "diagnosis")),
    )
    target_table.store(tables["biopsies"])
    return target_table.merge(tables["biopsy_revisions"])


def upsert_machine_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the incoming machine records and return the latest record for each vendor and model."""
    tables = Tables(spark, sf_dir)
    merge_keys = ("vendor", "model_name")
    target_table = UpsertedTable(
        Location.scratch(spark, "machines"), tables.catalog["machines"], merge_keys
    )
    target_table.store(tables["machines"], "row_id")
    target_table.deliver(tables["raw_lines"])
    return target_table.read()
