"""Feature preparation jobs: fit the preparation, apply it, and save the prepared rows and the fitted state."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.jobs.workspace import Run
from tablemill.operators.preparation import FittedPreparation, Preparation
from tablemill.operators.splitting import SPLIT, TRAIN, CalendarSplit, filter_split
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Location, PartitionedTable, Snapshots

PREPARED = "prepared"
PREPARATION = "preparation"
LOAD_NUMBER_COLUMN = "load_no"


class PreparedData(NamedTuple):
    preparation: FittedPreparation
    rows: DataFrame


def feature_job(
    rows: DataFrame,
    preparation: Preparation,
    run: Run,
    columns: Sequence[str] | None = None,
    calendar: CalendarSplit | None = None,
    keep_rows: bool = False,
) -> PreparedData:
    """Fit the preparation on the training split only and apply it to all rows. Requires a ``split`` column.

    Saves ``columns`` (all by default) partitioned by split, so each split can be read on its own, and returns the
    fitted preparation and the saved rows. If the ``calendar`` used for splitting is given, fitting scans only the
    training dates. With ``keep_rows``, training rows that a stage drops are excluded from the fit but still saved.
    """
    fitted = preparation.fit(filter_split(rows, TRAIN, calendar))
    prepared_df = fitted.transform(rows) if keep_rows else fitted.prepare(rows)
    saved_df = run.table(PREPARED).write(
        prepared_df.select(*columns or prepared_df.columns), [SPLIT]
    )
    save_state(fitted, run.table(PREPARATION))
    run.note("prepare", saved_df)
    return PreparedData(fitted, saved_df)


class IncrementalFeatureTable:
    """A feature table built from incremental loads, which may overlap or be replayed.

    The first load fits the preparation and later loads reuse it, so old and new rows stay comparable. Loads
    are append-only and write only to the split partitions that have new rows.
    """

    def __init__(
        self,
        location: Location,
        preparation: Preparation,
        key: str,
        calendar: CalendarSplit | None = None,
    ):
        self.location = location
        self.preparation = preparation
        self.key = key
        self.calendar = calendar
        self.state = Snapshots(location / PREPARATION)

    def load(self, rows: DataFrame, load_no: int) -> DataFrame:
        """Append rows whose key isn't in the table yet, tagged with ``load_no``, and return the full table."""
        if not self.state.exists():
            save_state(
                self.preparation.fit(filter_split(rows, TRAIN, self.calendar)),
                self.state,
            )
        prepared_df = (
            load_state(self.state)
            .prepare(rows)
            .withColumn(LOAD_NUMBER_COLUMN, F.lit(load_no))
        )
        table = PartitionedTable(self.location / PREPARED, prepared_df.schema, [SPLIT])
        table.append_new(prepared_df, [self.key])
        return table.read()
