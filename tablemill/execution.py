"""Spark execution utilities: shared scratch space, reliable checkpoints, size checks and concurrency."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill.errors import ConfigError, SizeLimitError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TASK_COLUMN = "task"
BROADCAST_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_JOBS = 10
_MAX_PARTITIONS_PER_SLOT = 32
_MIN_ROWS_PER_PARTITION = 50_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Materialized:
    """A DataFrame saved to reliable storage, with its exact row count and uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory. This truncates the lineage, so executor loss triggers no recomputation."""
    get_shared_dir(rows.sparkSession)
    return _reset_overflowed_size_estimate(rows.checkpoint())


def _reset_overflowed_size_estimate(df: DataFrame) -> DataFrame:
    """Reset Catalyst's size estimate to unknown if it no longer fits in a long.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In a loop that joins
    its own result twice, the number of digits in the estimate doubles every iteration, until planning takes hours.
    """
    execution = df._jdf.queryExecution()
    spark = df.sparkSession
    if execution.analyzed().stats().sizeInBytes() < 1 << 63:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), df._jdf.schema(), False
        ),
        spark,
    )


def materialize(
    rows: DataFrame, save_fn: Callable[[DataFrame], DataFrame] = checkpoint
) -> Materialized:
    """Save a DataFrame, by default with :func:`checkpoint`, and compute its row count and size in the same pass."""
    observation = Observation()
    size = F.sum(F.lit(_variable_length_bytes(rows, rows.schema)))
    saved_df = save_fn(
        rows.observe(observation, F.count("*").alias("count"), size.alias("size"))
    )
    stats = observation.get
    return Materialized(saved_df, stats["count"], stats["size"] or 0)


def _variable_length_bytes(
    value: DataFrame | Column, data_type: DataType
) -> Column | int:
    """Return a value's size in bytes, excluding its eight-byte slot. Fixed-width types return a plain int."""
    if isinstance(data_type, StructType):
        return sum(
            8 + _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        if isinstance(
            element_bytes := _variable_length_bytes(value[0], element_type), int
        ):
            size = F.array_size(value) * (8 + element_bytes)
        else:
            size = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + 8 + _variable_length_bytes(x, element_type),
            )
        return F.coalesce(size, F.lit(0))
    if isinstance(data_type, (StringType, BinaryType, MapType)):
        return F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
    return 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it, and unpersist it on exit.

    Spark doesn't automatically coalesce the small partitions of a cache or a micro-batch, so every output would get
    one small file per partition. To avoid that, partitions are coalesced here based on the row count.
    """
    try:
        yield rows.coalesce(1 + rows.persist().count() // _MIN_ROWS_PER_PARTITION)
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising :class:`SizeLimitError` instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Converting via Arrow makes it a local relation of known size."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, one per item, so that stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`parallel_map`."""
    return parallel_map(spark, lambda task: task(), tasks)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition so that expensive per-row work uses all task slots, even if the input has only a few files.

    Input with more partitions than slots is returned unchanged. Input with exactly one partition per slot is still
    repartitioned, because a file can be split evenly across the slots yet contain a single row group.
    """
    slots = get_task_slots(rows.sparkSession)
    return rows.repartition(slots) if _max_source_partitions(rows) <= slots else rows


def _max_source_partitions(rows: DataFrame) -> int:
    """Return the maximum partition count among the plan's sources, without triggering a job."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    return max(source.execute().getNumPartitions() for source in sources)


def repartition_by_task(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by the zero-based ``task`` column, assigning tasks to partitions round-robin.

    Hash partitioning could put several expensive groups in one partition, and AQE would coalesce them for being small.
    """
    n_partitions = max(
        1, min(n_tasks, _MAX_PARTITIONS_PER_SLOT * get_task_slots(rows.sparkSession))
    )
    return rows.repartitionById(n_partitions, TASK_COLUMN)


def group_by_task(rows: DataFrame, n_tasks: int) -> GroupedData:
    """Apply :func:`repartition_by_task` and group by the ``task`` column."""
    return repartition_by_task(rows, n_tasks).groupBy(TASK_COLUMN)
