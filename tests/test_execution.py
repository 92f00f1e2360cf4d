"""Tests for checkpoint directory selection and recovery of results after executor loss."""

from types import SimpleNamespace

import pytest

from tablemill.errors import ConfigError
from tablemill.execution import checkpoint, get_shared_dir, spread, get_task_slots
from tablemill.queries import splits, transforms
from tests.support import to_sorted_rows


def make_fake_session(
    master: str, conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Return a stub of a new SparkSession that records ``setCheckpointDir`` calls in ``checkpoint_dirs``."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}, checkpoint_dirs))
    assert (
        get_shared_dir(
            make_fake_session(
                "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = []
    assert [
        get_shared_dir(make_fake_session("local[2]", {}, checkpoint_dirs))
    ] == checkpoint_dirs


def test_spread_never_reduces_partition_count(spark):
    slots = get_task_slots(spark)
    for n_partitions, expected in [(1, slots), (3 * slots, 3 * slots)]:
        assert (
            spread(
                checkpoint(spark.range(0, 1000, 1, n_partitions))
            ).rdd.getNumPartitions()
            == expected
        )


@pytest.mark.parametrize("query", [splits.split_ordered, transforms.encode_index])
def test_results_are_unchanged_after_executor_loss(spark, sf_dir, query):
    result_df = query(spark, sf_dir)
    expected = to_sorted_rows(result_df)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_sorted_rows(result_df) == expected


def test_checkpoint_keeps_size_estimate_bounded_in_iterative_self_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(8):
        df = checkpoint(df.join(df, "id").join(df, "id"))
        assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 1 << 63
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
