"""Surrogate keys for tables without a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import get_task_slots
from tablemill.functions.hashing import row_fingerprint

COPIES_PER_CHUNK = 100_000


def with_row_key(df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add a unique ``row_key`` and ``copy_no``, which numbers duplicate rows from 1. No rows are dropped.

    The key depends only on a row's values and its copy number, so it is stable when rows are reordered or added.
    Duplicates are interchangeable, so they are counted, which allows partial aggregation before the shuffle, and
    then exploded back into rows. Heavily duplicated rows are exploded in chunks across tasks to avoid skew.
    """
    first_copy_no = F.col("_first")
    n_copies = F.col("_copies")
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    counts_df = counts_df.withColumn("_digest", row_fingerprint(df.schema.fields))

    unskewed_df = counts_df.where(n_copies <= copies_per_chunk).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), n_copies, F.lit(copies_per_chunk)))
    skewed_df = counts_df.where(n_copies > copies_per_chunk).withColumn(
        "_first", chunk_starts
    )
    chunks_df = unskewed_df.unionByName(
        skewed_df.repartition(get_task_slots(df.sparkSession), "_digest", first_copy_no)
    )

    last_copy_no = F.least(first_copy_no + (copies_per_chunk - 1), n_copies)
    numbered_df = chunks_df.withColumn(
        "copy_no", F.explode(F.sequence(first_copy_no, last_copy_no))
    )
    return numbered_df.select(
        F.concat_ws("-", "_digest", "copy_no").alias("row_key"), *df.columns, "copy_no"
    )
