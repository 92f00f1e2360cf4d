"""Configuration for splitting a dataset into training, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tablemill.errors import ConfigError
from tablemill.functions.hashing import DEFAULT_SEED
from tablemill.operators import splitting
from tablemill.plans.recipes import RECORDED_AT, TEST_FROM, VALIDATION_FROM
from tablemill.sources.catalog import validate_choice

SPLIT_METHODS = ("calendar", "random", "stratified", "ordered")

_FILE_ORDER = ("file_name", "line_no")


@dataclass(frozen=True)
class SplitConfig:
    """``calendar`` splits on ``recorded_at`` at two cutoff dates. Other methods use ``weights`` and need no timestamps.

    ``ordered`` sorts by source file name and line number, or by the key for rows that weren't read from files.
    """

    method: str = "calendar"
    weights: Sequence[int] = (60, 20, 20)
    seed: int = DEFAULT_SEED
    validation_from: str = VALIDATION_FROM.isoformat()
    test_from: str = TEST_FROM.isoformat()

    def __post_init__(self) -> None:
        validate_choice(self.method, SPLIT_METHODS, "split")
        if len(self.weights) != 3 or min(self.weights) < 0 or not self.weights[0]:
            raise ConfigError(
                "a split has three weights, none negative and the first above 0"
            )

    @property
    def calendar(self) -> splitting.CalendarSplit | None:
        """The calendar split for the configured cutoff dates, or ``None`` for other methods."""
        cutoffs = map(date.fromisoformat, (self.validation_from, self.test_from))
        return (
            splitting.CalendarSplit(RECORDED_AT, *cutoffs)
            if self.method == "calendar"
            else None
        )

    def assign(self, rows: DataFrame, key: str, label: str) -> DataFrame:
        """Add the ``split`` column using the configured method."""
        match self.method:
            case "calendar":
                split_df = self.calendar.assign(rows)
            case "random":
                split_df = splitting.split_random(rows, key, self.weights, self.seed)
            case "stratified":
                split_df = splitting.split_stratified(
                    rows, key, label, self.weights, self.seed
                )
            case _:
                order_by = [name for name in _FILE_ORDER if name in rows.columns]
                split_df = splitting.split_in_order(
                    rows, [*order_by, key], self.weights
                )
        return split_df.select(*rows.drop(splitting.SPLIT).columns, splitting.SPLIT)
