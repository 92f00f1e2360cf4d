"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablemill import build_session
from tablemill.execution import create_local_df
from tablemill.sources.storage import Location
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def location(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def uncoalesced(spark: SparkSession):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(params=["sf_dir", "awkward_dir"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard and edge-case table directories."""
    return request.getfixturevalue(request.param)
