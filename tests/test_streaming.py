"""Streaming recovery tests for failures between a batch write and its commit. All test data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tablemill import (
    Catalog,
    DatasetSpec,
    Field,
    ModelPlan,
    Preparation,
    Roles,
    named_metrics,
    save_state,
)
from tablemill.execution import create_local_df
from tablemill.models.neighbours import KnnClassifier
from tablemill.operators.missing import MedianImputer
from tablemill.primitives.moments import ColumnSummary
from tablemill.sources.storage import Snapshots
from tablemill.sources.tables import SCHEMAS
from tablemill.streaming.feed import ROCKSDB_STATE_CONF, read_parquet_stream
from tablemill.streaming.lines import InferenceStream, IngestStream
from tablemill.streaming.tallies import (
    DailyAccuracyStream,
    MonthlyClassStream,
    RunningSummaryStream,
)
from tests.support import assert_rows, to_sorted_rows

EARLY = datetime(2020, 1, 31, 23, 59)
LATE = datetime(2024, 6, 1)
SIZES = DatasetSpec(
    "sizes",
    "classification",
    (Field("x", "int"), Field("size", "string", "label", "nominal")),
)
FIRST_LINES = [
    (1, "sizes", "f", 1, "2,small", LATE),
    (2, "sizes", "f", 2, "two,small", LATE),
]
SECOND_LINES = [
    *FIRST_LINES,
    (3, "sizes", "f", 3, "90,?", EARLY),
    (4, "Sizes", "g", 1, "1,a", EARLY),
]


def run_with_crash_and_restart(job_factory, schema, first_rows, second_rows):
    """Process the first batch, fail just after writing the second, then restart with a new job instance."""
    job = job_factory()
    landing = job.location / "landing"

    def append_to_landing(rows):
        create_local_df(landing.spark, rows, schema).coalesce(1).write.parquet(
            landing.path, "append"
        )

    append_to_landing(first_rows)
    job.catch_up(read_parquet_stream(landing, schema))
    append_to_landing(second_rows)
    original_write = job.write

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise InterruptedError("stopped before the commit")

    job.write = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        job.catch_up(read_parquet_stream(landing, schema))
    restarted_job = job_factory()
    restarted_job.catch_up(read_parquet_stream(landing, schema))
    return restarted_job


def test_ingests_each_line_exactly_once(spark, location):
    job = run_with_crash_and_restart(
        lambda: IngestStream(location, Catalog([SIZES])),
        SCHEMAS["raw_lines"],
        FIRST_LINES,
        SECOND_LINES,
    )
    assert to_sorted_rows(
        job.store.records("sizes").read(), "line_id", "x", "size"
    ) == [(1, 2, "small"), (3, 90, None)]
    assert to_sorted_rows(job.store.quarantine.read(), "line_id", "outcome") == [
        (2, "bad_number"),
        (4, "unknown_dataset"),
    ]
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_CONF)


@pytest.mark.parametrize("block_rows", [30, 1000])
def test_saved_model_scores_each_record_exactly_once(frame, location, block_rows):
    train_df = frame(
        "key int, x int, size string",
        [(x, x, "small" if x < 50 else "large") for x in range(101)],
    )
    preparation = Preparation({"impute": MedianImputer(["x"])})
    estimator = KnnClassifier(k=1, block_rows=block_rows)
    plan = ModelPlan(
        estimator, Roles(["x"], "size", "key"), named_metrics("accuracy"), preparation
    )
    model_store = Snapshots(location / "model")
    save_state(plan.fit(train_df), model_store)

    second_rows = [*SECOND_LINES, (5, "sizes", "f", 4, "?,small", LATE)]
    job = run_with_crash_and_restart(
        lambda: InferenceStream(location, SIZES, model_store),
        SCHEMAS["raw_lines"],
        FIRST_LINES,
        second_rows,
    )
    predictions = to_sorted_rows(
        job.predictions.read(), "line_id", "neighbour_id", "prediction"
    )
    assert predictions == [(1, 2, "small"), (3, 90, "large"), (5, 50, "large")]
    assert to_sorted_rows(job.quarantine.read(), "line_id") == [(2,)]


def test_daily_counts_are_idempotent_on_replay(frame, location):
    runs_df = frame("run_id bigint", [(7,)])
    labels_df = frame("row_id bigint, label string", [(1, "acc"), (2, None)])
    first_rows = [(1, 7, 1, "acc", None, LATE), (2, 8, 1, "acc", None, LATE)]
    second_rows = [
        *first_rows,
        (3, 7, 1, None, None, LATE),
        (4, 7, 2, "acc", None, EARLY),
    ]
    job = run_with_crash_and_restart(
        lambda: DailyAccuracyStream(location, runs_df, labels_df),
        SCHEMAS["predictions"],
        first_rows,
        second_rows,
    )
    assert_rows(
        job.daily.read(),
        [(7, LATE.date(), 2, 2, 1, 0.5), (7, EARLY.date(), 1, 0, 0, None)],
    )


def test_running_statistics_match_batch_fit(frame, location):
    first_rows = [(1.0, None), (float("nan"), None)]
    second_rows = [(3.0, None), (5.0, None)]
    job = run_with_crash_and_restart(
        lambda: RunningSummaryStream(location, ["x", "y"]),
        "x double, y int",
        first_rows,
        second_rows,
    )
    assert job.summaries() == {
        "x": ColumnSummary(3, 1.0, 5.0, 3.0, 2.0),
        "y": ColumnSummary(0, None, None, None, None),
    }
    assert to_sorted_rows(
        job.exported.read(before_batch=1), "field_name", "n_missing"
    ) == [("x", 1), ("y", 2)]
    assert_rows(
        job.current_model("y").predict(frame("x double", [(None,), (9.0,)])),
        [(0.5, None), (2.0, None)],
    )
    assert job.current_model("x").model.value == 3.0


def test_late_data_updates_majority_class_of_later_months(location):
    first_rows = [(1, "b", LATE), (None, "b", LATE), (1, "?", datetime(2019, 1, 1))]
    second_rows = [(1, "a", EARLY), (1, "a", LATE)]
    job = run_with_crash_and_restart(
        lambda: MonthlyClassStream(location, "label", {"n_a": "a", "n_b": "b"}, ["x"]),
        "x int, label string, recorded_at timestamp_ntz",
        first_rows,
        second_rows,
    )
    assert_rows(
        job.history(),
        [
            (date(2019, 1, 1), 1, 0, 0, 0, 1, None),
            (date(2020, 1, 1), 1, 1, 0, 0, 2, "a"),
            (date(2024, 6, 1), 3, 1, 2, 1, 5, "a"),
        ],
    )
