"""Consecutive row numbers and running sums within groups of any size.

Each group is split into ordered buckets that tasks number independently. A running sum over the bucket sizes,
stored as one row per bucket, then gives each bucket its offset.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import Materialized, checkpoint, materialize, get_task_slots

POSITION_COL = "row_position"
GROUP_SIZE_COL = "group_size"

_BUCKET_KEY = ["_group", "_bucket"]
_BUCKETS_PER_PARTITION = 16
_ROWS_PER_PARTITION = 1 << 18


def add_random_row_numbers(
    df: DataFrame, group_cols: Sequence[str], random_value: Column, key: str
) -> DataFrame:
    """Add a 1-based ``row_position`` and ``group_size``, ordering each group by a uniform random value in [0, 1).

    The random value already distributes each group evenly across buckets, so the rows are shuffled only once.
    Bucket and partition counts scale with the row count, which keeps each task's sort bounded.
    """
    n_partitions = max(
        get_task_slots(df.sparkSession), math.ceil(df.count() / _ROWS_PER_PARTITION)
    )
    n_buckets = _BUCKETS_PER_PARTITION * n_partitions
    bucketed = df.withColumns(
        {"_group": group_key(group_cols), "_bucket": F.floor(random_value * n_buckets)}
    )
    offsets = materialize(
        _with_offsets(bucketed.groupBy(_BUCKET_KEY).agg(F.count("*").alias("_size")))
    )
    # Spark sorts much faster when the leading sort key is a long rather than a struct.
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_bucket", "_group").orderBy(random_value, key)
    )
    ranked = bucketed.repartition(n_partitions, "_bucket").withColumn(
        "_place", bucket_row_number
    )
    numbered = ranked.join(offsets.for_join(), _BUCKET_KEY).withColumn(
        POSITION_COL, F.col("_offset") + F.col("_place")
    )
    return numbered.select(*df.columns, POSITION_COL, GROUP_SIZE_COL)


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> Materialized:
    """Add a 1-based ``row_position`` in global sort order, and the total row count as ``group_size``."""
    return add_scan_order_row_numbers(df.orderBy(*order_by), [], F.spark_partition_id())


def add_scan_order_row_numbers(
    df: DataFrame, group_cols: Sequence[str], bucket: Column
) -> Materialized:
    """Number rows in scan order. Each bucket of a group must be contiguous and within a single partition.

    Buckets are numbered in ascending order. Rows are checkpointed with their position in the partition, so a
    retried task sees the same layout that was used to compute the offsets.
    """
    helper_cols = {
        "_group": group_key(group_cols),
        "_bucket": bucket,
        "_place": F.monotonically_increasing_id(),
    }
    snapshot = materialize(df.withColumns(helper_cols))
    bucket_sizes = snapshot.rows.groupBy(_BUCKET_KEY).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offsets = materialize(_with_offsets(bucket_sizes))
    position = F.col("_offset") + F.col("_place") - F.col("_first") + 1
    numbered = snapshot.rows.join(offsets.for_join(), _BUCKET_KEY).withColumn(
        POSITION_COL, position
    )
    return dataclasses.replace(
        snapshot, rows=numbered.select(*df.columns, POSITION_COL, GROUP_SIZE_COL)
    )


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum as ``<name>`` and its group total as ``total_<name>``.

    ``order_by`` must have no ties within a group. Buckets are range partitions, checkpointed so that every step
    sees the same boundaries.
    """
    helper_cols = {"_group": group_key(group_cols), "_bucket": F.spark_partition_id()}
    snapshot = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {**helper_cols, **measures}
        )
    )
    bucket_sums = snapshot.groupBy(_BUCKET_KEY).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offset_window = Window.partitionBy("_group").orderBy("_bucket")
    offset_cols = {
        f"_before_{name}": F.sum(name).over(offset_window) - F.col(name)
        for name in measures
    }
    total_cols = {
        f"total_{name}": F.sum(name).over(Window.partitionBy("_group"))
        for name in measures
    }
    offsets = materialize(
        bucket_sums.withColumns(offset_cols | total_cols).drop(*measures)
    )

    window = (
        Window.partitionBy(_BUCKET_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (F.col(f"_before_{name}") + F.sum(name).over(window)).alias(name)
        for name in measures
    ]
    return snapshot.join(offsets.for_join(), _BUCKET_KEY).select(
        *df.columns, *running_sums, *total_cols
    )


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a null-safe join key. Nulls compare equal inside a struct."""
    return F.struct(*group_cols) if group_cols else F.lit(0)


def _with_offsets(bucket_sizes: DataFrame) -> DataFrame:
    offset_window = Window.partitionBy("_group").orderBy("_bucket")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("_size")
    return bucket_sizes.withColumns(
        {
            "_offset": F.sum(size).over(offset_window) - size,
            GROUP_SIZE_COL: F.sum(size).over(group_window),
        }
    )
