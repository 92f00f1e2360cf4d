"""Tests that queries with a SQL equivalent return the same schema and rows as that SQL in DuckDB."""

from datetime import datetime

import pytest

from tablemill.errors import FitError
from tablemill.queries import (
    features,
    models,
    runs,
    validation,
)
from tests.awkward_tables import write_tables_since

QUERIES_REQUIRING_TRAINING_DATA = [
    runs.training_run,
    runs.training_run_knn,
    runs.training_run_multiclass,
    runs.training_run_continuous_tree,
    runs.training_run_open_categories,
    features.feature_selection_job,
    models.null_classifier,
    models.null_regressor,
]


@pytest.fixture(scope="module")
def untrained_dir(data_root, tmp_path_factory):
    return write_tables_since(
        data_root / "sf0.001", tmp_path_factory.mktemp("later"), datetime(2023, 1, 1)
    )


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    return write_tables_since(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty"), datetime(2100, 1, 1)
    )


@pytest.mark.parametrize("query", QUERIES_REQUIRING_TRAINING_DATA)
def test_raises_fit_error_without_training_rows(spark, untrained_dir, query):
    with pytest.raises(FitError):
        query(spark, untrained_dir)
