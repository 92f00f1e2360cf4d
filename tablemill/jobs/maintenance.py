"""Keep stored datasets up to date by merging revisions and upserting new deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, materialize, run_in_parallel
from tablemill.functions.numeric import count_missing
from tablemill.operators.merging import RevisionRules, get_latest_per_key
from tablemill.sources import delimited
from tablemill.sources.catalog import DatasetSpec
from tablemill.sources.storage import Location, PartitionedTable, Snapshots


class RevisedTable:
    """A stored copy of a table into which revisions are merged.

    The current rows are derived from the original rows and the full revision log, so a late or duplicate
    revision cannot overwrite a newer one, regardless of how the revisions are batched.
    """

    def __init__(self, location: Location, rules: RevisionRules):
        self.location, self.rules = location, rules
        self.original = Snapshots(location / "original")
        self.current = Snapshots(location / "current")
        self.quarantine = Snapshots(location / "quarantine")

    def store(self, df: DataFrame) -> None:
        self.original.write(df)

    def merge(self, revisions_df: DataFrame) -> DataFrame:
        """Merge revisions into the table and return the current rows."""
        revision_log = PartitionedTable(
            self.location / "revisions", revisions_df.schema
        )
        revision_log.append_new(revisions_df.distinct(), ["revision_id"])
        original_df = self.original.read()
        log_df = revision_log.read()
        merged_df, _ = run_in_parallel(
            self.location.spark,
            lambda: self.current.write(self.rules.apply(original_df, log_df)),
            lambda: self.quarantine.write(self.rules.unusable(original_df, log_df)),
        )
        return merged_df


class UpsertedTable:
    """A stored dataset with one current row per key, into which delivered lines are upserted.

    The row with the latest ``recorded_at`` is kept in full. Ties prefer delivered rows over initially stored rows,
    then the highest source ID. These ordering columns are stored with the row, so delivery order does not matter.
    """

    _PRECEDENCE = ("recorded_at", "delivered", "source_id")

    def __init__(self, location: Location, spec: DatasetSpec, key: Sequence[str]):
        self.location = location
        self.spec = spec
        self.key = key
        self.current = Snapshots(location / "current")
        self.rejected_lines = PartitionedTable(
            location / "rejected_lines", delimited.REJECT_SCHEMA
        )

    def store(self, df: DataFrame, row_id_col: str) -> None:
        """Load the initial snapshot of the dataset, as it was before any delivery."""
        self._upsert(self._candidates(df, row_id_col, delivered=False))

    def deliver(self, lines: DataFrame) -> None:
        classified_df = checkpoint(delimited.get_dataset_lines(lines, self.spec))
        self.rejected_lines.append_new(
            delimited.set_aside(classified_df), delimited.LINE_KEY
        )
        self._upsert(
            self._candidates(
                delimited.records(classified_df, self.spec), "line_id", delivered=True
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``outcome`` since :meth:`store`: inserted, updated or kept."""
        outcome = (
            F.when(~F.col("was_stored"), "inserted")
            .when(F.col("delivered"), "updated")
            .otherwise("kept")
        )
        return self.current.read().select(
            *self.spec.names(), "recorded_at", outcome.alias("outcome")
        )

    def _candidates(
        self, df: DataFrame, source_id_col: str, delivered: bool
    ) -> DataFrame:
        metadata_cols = {
            "delivered": F.lit(delivered),
            "source_id": F.col(source_id_col),
            "was_stored": F.lit(not delivered),
        }
        return df.withColumns(metadata_cols).select(
            *self.spec.names(), "recorded_at", *metadata_cols
        )

    def _upsert(self, candidates_df: DataFrame) -> None:
        has_key = count_missing(candidates_df, self.key) == 0
        missing_key_table = PartitionedTable(
            self.location / "without_key", candidates_df.schema
        )
        run_in_parallel(
            self.location.spark,
            lambda: self.current.write(self._merged(candidates_df.where(has_key))),
            lambda: missing_key_table.append_new(
                candidates_df.where(~has_key), ["source_id", "delivered"]
            ),
        )

    def _merged(self, candidates_df: DataFrame) -> DataFrame:
        """Build the next snapshot. If the incoming keys can be broadcast, unmatched stored rows are not shuffled."""
        if not self.current.exists():
            return self._winners(candidates_df)
        current_df = self.current.read()
        key_cols = list(self.key)
        incoming_keys = materialize(candidates_df.select(key_cols).distinct())
        if not incoming_keys.fits_broadcast:
            return self._winners(candidates_df.unionByName(current_df))
        matched_df, unmatched_df = (
            current_df.join(incoming_keys.for_join(), key_cols, how)
            for how in ("left_semi", "left_anti")
        )
        return self._winners(candidates_df.unionByName(matched_df)).unionByName(
            unmatched_df
        )

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        ever_stored = F.bool_or("was_stored").alias("ever_stored")
        latest_df = get_latest_per_key(
            candidates_df, self.key, self._PRECEDENCE, ever_stored
        )
        return latest_df.withColumn("was_stored", F.col("ever_stored")).select(
            candidates_df.columns
        )
