"""Shared DataFrame helpers for corpus operators: row keys, passthrough columns and staging tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import Materialized, materialize, new_scratch_path, spread
from tablemill.functions.sql_text import identifier

ROW_KEY = ["key_id", "key_tag"]

# Arrow batches and vectored reads both allocate off-heap buffers, which the allocator is slow to release.
_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Staged rows can be several megabytes each, so the writer must check page sizes early and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def doc_id_column() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> list[Column]:
    """Return a non-null, two-column composite key that identifies rows by id and text."""
    return [
        F.coalesce(doc_id_column(), F.lit(0)).alias("key_id"),
        F.xxhash64("doc_id", text_or_empty()).alias("key_tag"),
    ]


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Distribute rows across all task slots and limit off-heap buffers to leave memory for Python workers.

    The settings persist on the session. Values that are already set are not overridden.
    """
    conf = df.sparkSession.conf
    for key, value in _SMALL_BUFFER_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spread(df)


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, table: DataFrame):
        self._table = table
        self._aliases = {
            name: f"carried_{index}" for index, name in enumerate(table.columns)
        }

    def load(self, *working_cols: Column | str) -> DataFrame:
        """Select the given working columns along with the aliased input columns."""
        aliased_cols = [
            F.col(identifier(name)).alias(alias)
            for name, alias in self._aliases.items()
        ]
        return self._table.select(*working_cols, *aliased_cols)

    def unload(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input columns and append the result columns, which replace input columns of the same name."""
        input_cols = [
            F.col(alias).alias(name)
            for name, alias in self._aliases.items()
            if name.lower() not in result_cols
        ]
        return rows.select(*input_cols, *result_cols)


def with_conditional_window(
    joined_df: DataFrame,
    table: Materialized,
    condition: Column,
    col_name: str,
    window_expr: Column,
) -> DataFrame:
    """Add a window column to rows already joined to ``table`` on its key, using 0 where ``condition`` is false.

    After a broadcast join, only rows that meet the condition are shuffled, which avoids moving the other rows' text.
    A sort-merge join has already partitioned every row by the key, so the window adds no shuffle in that case.
    """
    if not table.fits_broadcast:
        return joined_df.withColumn(
            col_name, F.when(condition, window_expr).otherwise(0)
        )
    return (
        joined_df.where(~condition)
        .withColumn(col_name, F.lit(0))
        .unionByName(joined_df.where(condition).withColumn(col_name, window_expr))
    )


def save_table(rows: DataFrame) -> DataFrame:
    """Write rows as compressed Parquet to the shared scratch directory and read them back.

    Like a checkpoint, this truncates the lineage. Upstream shuffle files are cleaned up immediately, so a job with
    several large steps only needs enough disk space for the largest one.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> Materialized:
    """Materialize rows with :func:`save_table`, collecting size statistics in the same pass."""
    return materialize(rows, save_table)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared directory URI to an Arrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
