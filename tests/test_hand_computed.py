"""Tests comparing built-in queries with hand-computed results on small synthetic tables."""

import math
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill import Workspace
from tablemill.execution import to_struct_type
from tablemill.queries import (
    cleaning,
    evaluation,
    features,
    loading,
    profiles,
    transforms,
    validation,
)
from tablemill.sources.storage import Location, Snapshots
from tablemill.sources.tables import SCHEMAS
from tests.support import assert_rows, to_sorted_rows


def columns(**values: list) -> list[dict]:
    """Build training rows from the given column values, with sequential IDs starting at 0."""
    rows = [dict(zip(values, row)) for row in zip(*values.values(), strict=True)]
    return [
        {"row_id": i, "entry_id": i, "recorded_at": datetime(2022, 1, 1), **row}
        for i, row in enumerate(rows)
    ]


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """Return a function that writes test tables and copies the stored dataset configs.

    Unspecified columns are null and unspecified tables are empty.
    """

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(
                rows_by_table.get(name, []), to_arrow_schema(to_struct_type(schema))
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        shutil.copyfile(
            data_root / "sf0.001" / "dataset_columns.parquet",
            tmp_path / "dataset_columns.parquet",
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def scratch(monkeypatch, location):
    """Redirect query side outputs to the test location and return it."""
    monkeypatch.setattr(Location, "scratch", lambda spark, purpose: location)
    return location


BALLOTS = columns(
    party=list("aabb"),
    vote_01=list("ynyn"),
    vote_02=["y", "y", "y", None],
    vote_03=list("yynn"),
)


def test_information_gain(spark, tables):
    top_features_df = transforms.select_features(spark, tables(ballots=BALLOTS)).where(
        "feature_rank <= 3"
    )
    partial_gain = 1 - 0.75 * (math.log2(3) - 2 / 3)
    assert_rows(
        top_features_df,
        [
            ("vote_03", 1.0, 1, True),
            ("vote_02", partial_gain, 2, True),
            ("vote_01", 0.0, 3, True),
        ],
    )


def test_class_conditionals(spark, tables):
    result_df = profiles.class_conditionals(spark, tables(ballots=BALLOTS)).where(
        "field_name = 'vote_02'"
    )
    expected = [("y", "a", 2, 2 / 3, 1.0), ("y", "b", 1, 1 / 3, 0.5)]
    expected += [(None, "a", 0, 0.0, 0.0), (None, "b", 1, 1.0, 0.5)]
    assert_rows(result_df.drop("field_name"), expected)


def test_column_and_numeric_profiles(spark, tables):
    data_dir = tables(
        shellfish=columns(
            height=[1.0, 3.0, 2.0, math.nan],
            sex=["M", "M", "", None],
            rings=[1, 2, 3, 9],
        )
    )
    counts_df = profiles.profile_columns(spark, data_dir).where(
        "field_name IN ('height', 'sex', 'safety')"
    )
    assert_rows(
        counts_df,
        [
            ("shellfish", "height", 4, 1, 3),
            ("shellfish", "sex", 4, 1, 2),
            ("cars", "safety", 0, 0, 0),
        ],
    )
    numeric_df = profiles.profile_numeric(spark, data_dir).where(
        "field_name = 'height'"
    )
    assert_rows(numeric_df, [("shellfish", "height", 3, 1.0, 3.0, 2.0, 1.0, 0.5)])


def test_class_distribution(spark, tables):
    result_df = profiles.class_distribution(
        spark, tables(biopsies=columns(diagnosis=[2, 2, 2, 4, None]))
    )
    assert_rows(
        result_df,
        [
            ("biopsies", "2", 3, 0.75),
            ("biopsies", "4", 1, 0.25),
            ("biopsies", None, 1, None),
        ],
    )


def test_target_histogram(spark, tables):
    result_df = profiles.target_histogram(
        spark, tables(machines=columns(prp=[-1, 20, 21, 601, None]))
    )
    assert_rows(
        result_df.where("n_rows > 0"),
        [(0, None, 20, 2, 0.5), (1, 20, 100, 1, 0.25), (7, 600, None, 1, 0.25)],
    )


def test_domain_violations(spark, tables):
    biopsies = columns(mitoses=[0, 1, 10, 11])
    shellfish = columns(sex=["m", "M"], height=[0.1, math.inf])
    assert to_sorted_rows(
        cleaning.domain_violations(
            spark, tables(biopsies=biopsies, shellfish=shellfish)
        )
    ) == [
        ("biopsies", 0, "mitoses", "below_min", None, 0.0),
        ("biopsies", 3, "mitoses", "above_max", None, 11.0),
        ("shellfish", 0, "sex", "unknown_level", "m", None),
        ("shellfish", 1, "height", "not_finite", None, None),
    ]


def test_cross_validated_baselines(spark, tables):
    cars = columns(row_id=[0, 5, 1, 6, 11], acceptability=["a", "b", "b", "b", "a"])
    result_df = validation.cross_validate_null(
        spark, tables(cars=cars, fires=columns(area=[0.0, 2.0, 4.0]))
    )
    cars_stats = (5 / 12, math.sqrt(2) / 12)
    fires_stats = (6.0, math.sqrt(27))
    expected = [
        ("cars", 0, 3, 2, "b", None, 1 / 2, *cars_stats),
        ("cars", 1, 2, 3, "a", None, 1 / 3, *cars_stats),
        ("fires", 0, 2, 1, None, 3.0, 9.0, *fires_stats),
        ("fires", 1, 2, 1, None, 2.0, 0.0, *fires_stats),
        ("fires", 2, 2, 1, None, 1.0, 9.0, *fires_stats),
    ]
    assert_rows(result_df, expected)


def test_regression_model_comparison(spark, tables):
    runs = columns(
        run_id=[1, 2, 3],
        model_name=["a", "a", "b"],
        dataset=["shellfish"] * 3,
        run_mode=["training"] * 3,
    )
    predictions = columns(
        run_id=[1, 1, 2, 2, 3, 3],
        row_id=[0, 1] * 3,
        predicted_value=[3.0, 9.0, 5.0, 7.0, 2.0, 10.0],
    )
    data_dir = tables(
        shellfish=columns(rings=[2, 10]), model_runs=runs, predictions=predictions
    )
    result_df = (
        evaluation.metrics_report(spark, data_dir)
        .where("metric = 'rmse'")
        .drop("metric")
    )
    assert_rows(
        result_df,
        [
            ("a", 2, 2.0, math.sqrt(2), 1.0, 3.0, 2.0, 2),
            ("b", 1, 0.0, None, 0.0, 0.0, 4.0, 1),
        ],
    )


def test_out_of_range_scores_are_reported(spark, tables, scratch):
    features.feature_job_biopsies(
        spark, tables(biopsies=columns(mitoses=[1, 22, None]))
    )
    out_of_range_df = (
        Workspace(scratch).run("biopsies-features").table("out_of_range").read()
    )
    assert to_sorted_rows(out_of_range_df, "row_id", "field_name", "number_value") == [
        (1, "mitoses", 22.0)
    ]


def test_every_vote_vector_index_has_a_feature_name(spark, tables, scratch):
    vector = (
        features.feature_job_ballots(spark, tables(ballots=columns(vote_02=["?"])))
        .first()
        .features
    )
    feature_names = (
        Workspace(scratch).run("ballots-features").table("feature_names").read()
    )
    feature_names = {
        position: name
        for position, *name in to_sorted_rows(
            feature_names, "state_value", "field_name", "item"
        )
    }
    assert len(feature_names) == len(vector) == 48 and feature_names[
        vector.index(1)
    ] == ["vote_02", "?"]


def test_invalid_grids_are_reported(spark, tables, scratch):
    files = columns(file_name=["good", "short"], file_text=["1,2\nSF", "2,2\nSF"])
    assert loading.scan_grid(spark, tables(track_files=files)).count() == 2
    assert to_sorted_rows(Snapshots(scratch).read(), "file_name") == [("short",)]
