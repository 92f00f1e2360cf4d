"""Base class and utilities for running streaming jobs on a landing directory."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tablemill.execution import create_local_df
from tablemill.functions.hashing import DEFAULT_SEED
from tablemill.sources.storage import Location, Snapshots

# For unbounded state: RocksDB keeps it on executor disks, and changelog checkpointing uploads only the changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For a few dozen keys with map-side aggregation: use few partitions, since each commits a state store per batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming job: a transformation, a micro-batch sink and their Spark settings."""

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, location: Location):
        self.location = location

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation, including any stateful operations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After a failure, it is retried with the same rows and batch id."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query or resume from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write)
        )
        writer = writer.option(
            "checkpointLocation", (self.location / "checkpoint").path
        )
        with _QUERY_START_LOCK, _temporary_conf(stream_df.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config so that a query can copy it at startup."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_parquet_stream(
    landing_dir: Location, schema: str | StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an explicit schema."""
    landing_dir.make_folder()
    reader = landing_dir.spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(landing_dir.path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, keeping the first occurrence. Rows with the same key must be identical.

    Streaming deduplication shuffles by key, so a heavily duplicated row would cause skew. To limit this, rows are
    first deduplicated within each Arrow batch, before the shuffle. Only the key column is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys, return_index=True)[1]] = True
        return pa.array(mask)

    return stream_df.where(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def backfill(job: StreamJob, history_df: DataFrame, n_chunks: int = 3) -> None:
    """Backfill a new job by replaying the rows of an existing table, unchanged, in several chunks.

    The job stops after each chunk and resumes from its checkpoint, which limits the work lost on failure. The
    data is copied once, so pass only the rows and columns that the job reads.
    """
    staging_dir = job.location / "backfill"
    landing_dir = job.location / "landing"
    chunk_id = F.floor(F.rand(DEFAULT_SEED) * n_chunks)
    history_df.withColumn("instalment", chunk_id).write.partitionBy(
        "instalment"
    ).parquet(staging_dir.path)
    stream_df = read_parquet_stream(landing_dir, history_df.schema)
    for name in staging_dir.children():
        if name.startswith("instalment="):
            (staging_dir / name).move_to(landing_dir / name.replace("=", "-"))
            job.catch_up(stream_df)


class BatchVersionedTable:
    """A small table with a new snapshot version for each micro-batch.

    Each update builds on the latest version from an *earlier* batch, so replaying a batch is idempotent.
    """

    def __init__(self, location: Location, schema: str):
        self.snapshots = Snapshots(location)
        self.schema = schema

    def read(self, before_batch: int | None = None) -> DataFrame:
        for version in self.snapshots.versions():
            if before_batch is None or version.manifest["batch_id"] < before_batch:
                return version.read()
        return create_local_df(self.snapshots.location.spark, [], self.schema)

    def update(
        self, batch_id: int, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.snapshots.write(
            update_fn(self.read(batch_id)), notes={"batch_id": batch_id}
        )
