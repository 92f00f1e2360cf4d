"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Documents are hash-partitioned across the leaves of a tree, and digests are split into ranges of bounded size. Each
leaf builds one sorted run per range. In every round, each group of ``fan_in`` consecutive nodes merges its runs into
a single node, keeping one entry per distinct text. This forms a binomial tree when ``fan_in`` is 2. However many
duplicates a text has, a node receives it at most ``fan_in`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError, TablemillError
from tablemill.execution import Materialized, materialize, get_shuffle_partitions
from tablemill.llm.frames import (
    PassthroughColumns,
    doc_id_column,
    text_or_empty,
    with_conditional_window,
)

FAN_IN = 4
RUN_SIZE = 8192

_ENTRY_KEY = ["digest", "witness"]
_LEAF_KEY = [*_ENTRY_KEY, "leaf"]
_RANGES_PER_PARTITION = 4
_RANGE_PREFIX_BYTES = 4
# Maps each keep strategy to its aggregate function, pairwise ID selector and sort order.
_KEEP_STRATEGIES = {
    "smallest": (F.min, F.least, F.asc_nulls_last),
    "largest": (F.max, F.greatest, F.desc_nulls_last),
}

FingerprintFn = Callable[[Column], tuple[Column, Column]]


class DigestCollisionError(TablemillError):
    """Raised when different texts have the same fingerprint."""


def fingerprint(text: Column) -> tuple[Column, Column]:
    """Return the text's SHA-256 digest and an independent 64-bit hash (``witness``) that verifies digest matches."""
    return F.unhex(F.sha2(text, 256)), F.xxhash64(text)


def find_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    fan_in: int = FAN_IN,
    run_size: int = RUN_SIZE,
    fingerprint: FingerprintFn = fingerprint,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``, replacing columns with those names.

    Among identical texts, the row with the ``"smallest"`` or ``"largest"`` ID is kept. Entries merge only when both
    hashes match, and the full texts in each merged group are then compared, so a hash collision never drops a row.
    A merged run has at most roughly ``run_size`` entries.

    Null text is treated as empty. Exactly one row per group is kept, even among fully identical rows, and a null ID
    is kept only if the group has no non-null ID. Empty input produces empty output.
    """
    hashed_df, duplicate_groups = _run_merge_tree(
        documents, keep, fan_in, run_size, fingerprint
    )
    *_, sort_order = _KEEP_STRATEGIES[keep]
    is_first_in_leaf = (
        F.row_number().over(Window.partitionBy(_LEAF_KEY).orderBy(sort_order("doc_id")))
        == 1
    )
    flagged_df = (
        hashed_df.join(duplicate_groups.for_join(), _LEAF_KEY, "left")
        .withColumns(
            {
                "keep_id": F.coalesce("keep_id", "doc_id"),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        .withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first_in_leaf
        )
    )
    return PassthroughColumns(documents).unload(
        flagged_df, "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns unchanged.

    After filtering on ``keep_id``, only the retained row of a duplicate group can still appear more than once, so all
    other rows skip the window function.
    """
    hashed_df, duplicate_groups = _run_merge_tree(
        documents, keep, FAN_IN, RUN_SIZE, fingerprint
    )
    has_duplicates = F.col("group_size").isNotNull()
    joined_df = hashed_df.join(duplicate_groups.for_join(), _LEAF_KEY, "left")
    retained_df = joined_df.where(
        ~has_duplicates | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    row_number = F.row_number().over(Window.partitionBy(_LEAF_KEY).orderBy(_LEAF_KEY))
    return PassthroughColumns(documents).unload(
        with_conditional_window(
            retained_df, duplicate_groups, has_duplicates, "turn", row_number
        ).where("turn <= 1")
    )


def _run_merge_tree(
    documents: DataFrame,
    keep: str,
    fan_in: int,
    run_size: int,
    fingerprint: FingerprintFn,
) -> tuple[DataFrame, Materialized]:
    """Return the documents with their hashes and leaf assignments, and the verified duplicate groups per leaf."""
    if keep not in _KEEP_STRATEGIES or fan_in < 2:
        raise ConfigError(
            f"keep must be one of {sorted(_KEEP_STRATEGIES)}, and fan_in at least 2"
        )
    aggregate_ids, select_id, _ = _KEEP_STRATEGIES[keep]
    n_leaves = get_shuffle_partitions(documents.sparkSession)
    n_ranges = max(
        _RANGES_PER_PARTITION * n_leaves, math.ceil(documents.count() / run_size)
    )
    digest, secondary_hash = fingerprint(text_or_empty())
    leaf = F.pmod(F.xxhash64("doc_id"), F.lit(n_leaves)).cast("int").alias("leaf")
    hashed_df = PassthroughColumns(documents).load(
        doc_id_column(),
        text_or_empty(),
        digest.alias("digest"),
        secondary_hash.alias("witness"),
        leaf,
    )

    runs_df = _build_leaf_runs(hashed_df, aggregate_ids, n_ranges)
    n_nodes = n_leaves
    while n_nodes > 1:
        runs_df = _merge_round(runs_df, fan_in, select_id)
        n_nodes = math.ceil(n_nodes / fan_in)
    # With a plain inline, Spark would infer a filter that re-evaluates the last merge for every entry in a run.
    groups_df = runs_df.select(F.inline_outer("run")).where(F.col("group_size") > 1)
    # Replicate each group to every leaf that contains its text, so even the largest group joins without skew.
    duplicate_groups = materialize(
        groups_df.withColumn("leaf", F.explode("leaves")).drop("leaves")
    )
    _check_digest_collisions(hashed_df, duplicate_groups)
    return hashed_df, duplicate_groups


def _build_leaf_runs(
    hashed_df: DataFrame, aggregate_ids: Callable[[str], Column], n_ranges: int
) -> DataFrame:
    entries_df = hashed_df.groupBy(_LEAF_KEY).agg(
        aggregate_ids("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    digest_prefix = F.conv(
        F.hex(F.substring("digest", 1, _RANGE_PREFIX_BYTES)), 16, 10
    ).cast("bigint")
    digest_range = F.shiftright(digest_prefix * n_ranges, 8 * _RANGE_PREFIX_BYTES)
    entry = F.struct(
        *_ENTRY_KEY, "keep_id", "group_size", F.array("leaf").alias("leaves")
    )
    by_run = entries_df.groupBy(
        digest_range.alias("range"), F.col("leaf").alias("node")
    )
    return by_run.agg(F.sort_array(F.collect_list(entry)).alias("run"))


def _merge_round(
    runs_df: DataFrame, fan_in: int, select_id: Callable[[Column, Column], Column]
) -> DataFrame:
    """Merge the runs of every ``fan_in`` nodes. Spark's array sort detects the presorted runs and merges them."""
    merged = F.col("merged")
    group_starts = F.col("firsts")

    def is_group_start(index: Column) -> Column:
        key_matches = [
            merged[index][name].eqNullSafe(F.get(merged, index - 1)[name])
            for name in _ENTRY_KEY
        ]
        return ~(key_matches[0] & key_matches[1])

    def merge_entries(acc: Column, entry: Column) -> Column:
        return F.struct(
            *[acc[name].alias(name) for name in _ENTRY_KEY],
            select_id(acc["keep_id"], entry["keep_id"]).alias("keep_id"),
            (acc["group_size"] + entry["group_size"]).alias("group_size"),
            F.concat(acc["leaves"], entry["leaves"]).alias("leaves"),
        )

    def reduce_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(merged))
        return F.aggregate(
            F.slice(merged, start + 2, end - start - 1), merged[start], merge_entries
        )

    return (
        runs_df.groupBy("range", F.floor(F.col("node") / fan_in).alias("node"))
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .withColumn(
            "firsts", F.filter(F.sequence(F.lit(0), F.size(merged) - 1), is_group_start)
        )
        .select("range", "node", F.transform(group_starts, reduce_group).alias("run"))
    )


def _check_digest_collisions(
    hashed_df: DataFrame, duplicate_groups: Materialized
) -> None:
    duplicates_df = hashed_df.join(duplicate_groups.for_join(), _LEAF_KEY, "left_semi")
    collisions_df = (
        duplicates_df.groupBy(_ENTRY_KEY)
        .agg((F.min("text") != F.max("text")).alias("differ"))
        .where("differ")
    )
    if n_collisions := collisions_df.count():
        raise DigestCollisionError(
            f"{n_collisions} fingerprints stand for more than one text"
        )
