"""Skew-resistant left joins against a lookup table with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.execution import Materialized, materialize, get_shuffle_partitions
from tablemill.functions.numeric import count_true

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 0
_SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame, lookup_table: Materialized, on: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to the lookup table. Unmatched rows get nulls in the lookup columns.

    A small lookup table is broadcast. Otherwise the join is salted: each hot key gets salts in proportion
    to its row count, and its lookup row is replicated once per salt. Hot keys are detected by sampling,
    which affects only partitioning, never the result. AQE skew join handling isn't relied on, because
    Spark disables it for streaming queries and where it would add a shuffle.
    """
    join_keys = list(on)
    if lookup_table.fits_broadcast:
        return df.join(lookup_table.for_join(), join_keys, "left")
    return salted_lookup_join(
        df, lookup_table.rows, join_keys, find_hot_keys(df, join_keys)
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    """Run a :func:`lookup_join` without broadcasting the lookup table.

    ``hot_keys`` is the result of :func:`find_hot_keys` on ``df`` and can be reused across lookup tables.
    """
    n_salts = F.coalesce("_salts", F.lit(1))
    partition_id = F.col("_source")
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(
        count_true([F.col(key).isNull() for key in keys]) > 0, partition_id
    ).otherwise(partition_id % n_salts)
    salted = (
        df.withColumn("_source", F.spark_partition_id())
        .join(hot_keys, keys, "left")
        .withColumn("_salt", salt)
    )
    replicas = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted.join(
        replicas.drop("_salts").hint("merge"), [*keys, "_salt"], "left"
    )
    return joined.drop("_salt", "_salts", "_source")


def find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need multiple salts. The total salt count bounds the result size for any input."""
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(keys).sample(_SAMPLE_FRACTION, _SAMPLE_SEED).groupBy(keys).count()
    )
    sample_size = key_counts.agg(F.sum("count")).scalar()
    n_salts = F.ceil(F.col("count") / sample_size * total_salts).cast("int")
    return materialize(
        key_counts.select(*keys, n_salts.alias("_salts")).where(F.col("_salts") > 1)
    ).for_join()
