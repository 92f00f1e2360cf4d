"""Tests for configs, text file sources and output tables. All corrupt lines and files are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemill import Catalog, DatasetSpec, Field, Tables
from tablemill.errors import ConfigError, NotSavedError
from tablemill.execution import new_scratch_path
from tablemill.sources import delimited, grids
from tablemill.sources.storage import PartitionedTable, Snapshots
from tests.support import assert_rows, to_sorted_rows

POLLS = DatasetSpec(
    "polls",
    "classification",
    (
        Field("age", "int"),
        Field("vote", "string", "label", "nominal", missing_token=None),
    ),
    has_header=True,
)


def test_classifies_lines_by_first_matching_rule_with_per_column_missing_tokens(
    spark, tmp_path
):
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "a b+c.data").write_bytes(
        b"age,vote\r\n?,?\r\n 41 ,\ty\n\n7\nold,n\n2147483648,n\n1,a\rb"
    )
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "x.data").write_bytes(b"1,y\n")
    classified_df = delimited.classify_lines(
        delimited.read_lines(spark, str(tmp_path)), [POLLS]
    )

    records = delimited.records(classified_df, POLLS).select(
        "file_name", "line_no", "age", "vote"
    )
    assert_rows(
        records,
        [
            ("polls/a b+c.data", *row)
            for row in [(2, None, "?"), (3, 41, "y"), (8, 1, "a\rb")]
        ],
    )
    assert_rows(
        delimited.set_aside(classified_df).select("line_no", "line_text", "outcome"),
        [
            (1, "age,vote\r", "header"),
            (4, "", "blank"),
            (5, "7", "field_count"),
            (6, "old,n", "bad_number"),
            (7, "2147483648,n", "bad_number"),
            (1, "1,y", "unknown_dataset"),
        ],
    )


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    (tmp_path / "polls").mkdir()
    path = tmp_path / "polls" / "long.data"
    mtime = datetime(2021, 5, 6, 7, 8, 9)
    path.write_text("".join(f"{number},y\n" for number in range(1, 5001)))
    os.utime(path, (0, mtime.replace(tzinfo=UTC).timestamp()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    lines = delimited.read_lines(session, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 5
    assert_rows(
        lines.select("line_no", "line_text", "recorded_at"),
        [(n, f"{n},y", mtime) for n in range(1, 5001)],
    )


def test_validates_each_grid_file_independently(spark, tmp_path):
    files = {
        "unix": b"2,2\n#S\n.F",
        "dos": b"2,2\r\n#S\r\n.F\r\n\r\n",
        "cut": b"2,2\n#S\n",
        "none": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    summary = grids.summarize_grids(
        grids.validate_grids(grids.read_grid_files(spark, str(tmp_path)))
    )
    valid = ("ok", 2, 2, 1, 1, 1, 1)
    nulls = (None,) * 6
    assert_rows(
        summary,
        [
            ("unix", *valid),
            ("dos", *valid),
            ("cut", "bad_size", *nulls),
            ("none", "empty", *nulls),
        ],
    )


def test_invalid_configs_raise_config_error(spark, sf_dir, frame):
    with pytest.raises(ConfigError, match="unknown dataset 'Cars'"):
        Tables(spark, sf_dir).open_dataset("Cars")
    with pytest.raises(ConfigError, match="age int"):
        Catalog([POLLS])["polls"].check(frame("age string, vote string", []))
    with pytest.raises(ConfigError, match="exactly one label"):
        DatasetSpec("unlabelled", "regression", (Field("x"),))
    with pytest.raises(ConfigError, match="field type"):
        Field("x", "decimal")
    for name in ("Split", "_weight", "a.b", ""):
        with pytest.raises(ConfigError, match="name of a field"):
            Field(name)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_snapshot_round_trips_in_each_file_format(frame, location, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "\\N",
        "é\U0001f600",
        "null",
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, float("inf"), float("nan")] * 2
    rows = [
        (text, x, date(2020, 2, 29), datetime(2020, 1, 1, 0, 0, 0, 1))
        for text, x in zip(texts, numbers)
    ]
    df = frame("text string, x double, day date, at timestamp_ntz", rows)
    assert_rows(Snapshots(location).write(df, file_format=file_format), rows)


def test_failed_write_keeps_previous_snapshot_current(spark, location):
    store = Snapshots(location)
    with pytest.raises(NotSavedError):
        store.read()
    store.write(spark.range(3))

    def write_then_fail(output_location):
        spark.range(100).write.parquet(output_location.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.publish(write_then_fail)
    assert store.read().count() == 3
    assert store.write(store.read().union(spark.range(1))).count() == 4


def test_split_filter_prunes_other_partitions(frame, location):
    saved_df = Snapshots(location).write(
        frame("split string, x int", [("train", 1), ("test", 2)]), ["split"]
    )
    for path in Path(location.path).glob("*/split=test/*.parquet"):
        path.write_bytes(b"not parquet")
    assert to_sorted_rows(saved_df.where(F.col("split") == "train")) == [("train", 1)]


def test_append_skips_existing_keys_and_replace_overwrites_only_matching_partitions(
    frame, location
):
    table = PartitionedTable(location, "key int, part string", ["part"])
    assert table.read().count() == 0
    table.append_new(frame(table.schema, [(1, "a"), (2, "b")]), ["key"])
    table.append_new(frame(table.schema, [(2, "c"), (3, "b")]), ["key"])
    assert to_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "b")]
    table.replace_partitions(frame(table.schema, [(9, "b")]))
    assert to_sorted_rows(table.read()) == [(1, "a"), (9, "b")]


@pytest.mark.parametrize("name", ["..", "a/b", "", "*"])
def test_location_rejects_unsafe_path_segments(location, name):
    with pytest.raises(ConfigError):
        location / name


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
