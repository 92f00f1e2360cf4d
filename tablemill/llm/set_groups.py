"""Candidate grouping for the set similarity join: any two similar sets from different components share a group.

Shingles that occur in exactly the same sets are merged into one weighted feature (``trait`` in column names). Shingles
confined to one component only count towards a set's size. This preserves all overlaps between components, while
reducing a templated page to one feature per template slot.

With features ordered rarest first, two similar sets must share a feature in their prefixes (prefix filtering). Sets
that only share a frequent passage have no prefix feature in common and are pruned. The rest form groups that no edge
crosses. An oversized group is split by the first feature that a pair shares, its oversized subgroups by the second,
and so on. A set joins a subgroup only if its remaining features could still make it similar to a member. Splitting
affects only the cost, never the resulting edges.
"""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import Materialized, materialize, union_all
from tablemill.llm.components import connected_components, with_component
from tablemill.llm.frames import save_table, stage
from tablemill.primitives.lookup import lookup_join

# A set's load is its feature count plus this overhead, which bounds both the sets and the features per block.
_BASE_LOAD = 48
_OVERSIZED_GROUP_FACTOR = 4
_MAX_SPLIT_COST_RATIO = 0.9

Count = TypeVar("Count", Column, np.ndarray)


def is_similar(
    overlap: Count, size: Count, other_size: Count, threshold: Fraction
) -> Count:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (size + other_size) * threshold.numerator
    )


def group_sets(sets: DataFrame, threshold: Fraction, block_load: int) -> DataFrame:
    """Return one row per set and candidate ``group``, given ``node``, ``component`` and ``shingles``.

    Each row has the set's ``size``, its features (``traits``) ordered rarest first, their ``weights``, and the ``load``
    that it adds to a task. Groups are sized for comparison in blocks of ``block_load``.
    """
    profiles = save_table(_build_set_profiles(save_table(sets), threshold))
    initial_groups = connected_components(
        profiles.select("node", F.explode("roots").alias("root"))
    )
    unsplit = profiles.drop("roots").withColumns(
        {"passed": F.lit(0), "common": F.lit(0).cast("bigint")}
    )
    members = with_component(unsplit, initial_groups, "group")
    finalized = []
    while (
        groups_to_split := _select_groups_to_split(members, threshold, block_load)
    ).count:
        with_cost = lookup_join(members, groups_to_split, ["group"])
        finalized.append(
            with_cost.where(F.col("cost").isNull()).select(members.columns)
        )
        members = save_table(
            _split_by_next_feature(with_cost, threshold).select(members.columns)
        )
    return union_all([*finalized, members]).select(
        "group", "node", "component", "size", "load", "traits", "weights"
    )


def _build_set_profiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Convert sets to weighted features, keeping only those with enough overlap with other components.

    ``onward`` holds the suffix sums of the weights, followed by 0. ``roots`` holds the smallest node containing each
    prefix feature, that is, each feature that could be the first one shared with a similar set.
    """
    sized = sets.select(
        "node", "component", F.size("shingles").cast("bigint").alias("size"), "shingles"
    )
    postings = sized.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("trait"),
        F.min("node").alias("root"),
        (F.min("component") != F.max("component")).alias("is_shared"),
    )
    shared = (
        lookup_join(postings, stage(shingle_stats.where("is_shared")), ["shingle"])
        .where("is_shared")
        .repartition("node")
    )
    features = shared.groupBy(
        "node", "component", "size", "holders", "trait", "root"
    ).agg(F.count("*").alias("weight"))
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("holders"), "trait")
    features = features.withColumn(
        "onward",
        F.sum("weight").over(
            by_frequency_desc.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    rarest_first = F.sort_array(
        F.collect_list(F.struct("onward", "trait", "weight")), asc=False
    )
    in_prefix = is_similar(F.col("onward"), F.col("size"), F.col("onward"), threshold)
    roots = F.collect_set(F.when(in_prefix, F.col("root")))
    profiles = features.groupBy("node", "component", "size").agg(
        rarest_first.alias("own"), roots.alias("roots")
    )
    columns = {
        "load": F.size("own") + _BASE_LOAD,
        "traits": F.col("own.trait"),
        "weights": F.col("own.weight").cast("array<int>"),
        "onward": F.array_append("own.onward", F.lit(0).cast("bigint")),
    }
    return profiles.where(F.size("roots") > 0).withColumns(columns).drop("own")


def _select_groups_to_split(
    members: DataFrame, threshold: Fraction, block_load: int
) -> Materialized:
    """Select the oversized groups whose total cost drops when split. Only counts are shuffled, not features."""
    costs = _costs(members, ["group"], block_load)
    oversized = materialize(
        costs.where(F.col("cost") > _OVERSIZED_GROUP_FACTOR * F.col("load")).drop(
            "load"
        )
    )
    if not oversized.count:
        return oversized
    subgroups = _split_by_next_feature(
        lookup_join(members, oversized, ["group"]), threshold
    )
    split_costs = (
        _costs(subgroups, ["parent", "group"], block_load)
        .groupBy("parent")
        .sum("cost")
        .toDF("group", "after")
    )
    compared = oversized.rows.join(split_costs, "group", "left").fillna(0, "after")
    return materialize(
        compared.where(F.col("after") < _MAX_SPLIT_COST_RATIO * F.col("cost")).drop(
            "after"
        )
    )


def _costs(members: DataFrame, keys: list[str], block_load: int) -> DataFrame:
    """Compute each group's ``load``, ``least_size`` and ``cost``, the estimated shuffle to compare its components."""
    load = F.sum("load").cast("double")
    min_size = F.min("least_size").alias("least_size")
    components = members.groupBy(*keys, "component").agg(
        load.alias("load"), F.min("size").alias("least_size")
    )
    cost = load + (load**2 - F.sum(F.col("load") ** 2)) / block_load
    return components.groupBy(keys).agg(
        load.alias("load"), min_size, cost.alias("cost")
    )


def _split_by_next_feature(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode the members of groups with a non-null ``cost`` into one subgroup per feature they could share next.

    ``passed`` is the number of features a member has consumed, and ``common`` is the weight of those that its whole
    group shares. The index after the last feature is a sentinel for no further overlap, and is never consumed.
    """

    def can_reach_threshold(index: Column) -> Column:
        max_overlap = F.col("common") + F.col("onward")[index]
        return is_similar(
            max_overlap, F.col("size"), F.greatest("least_size", max_overlap), threshold
        )

    def build_assignment(index: Column) -> Column:
        return F.struct(
            F.xxhash64("group", F.get("traits", index)).alias("group"),
            F.least(index + 1, F.size("traits")).alias("passed"),
            (F.col("common") + F.coalesce(F.get("weights", index), F.lit(0))).alias(
                "common"
            ),
        )

    assignments = F.transform(
        F.filter(F.sequence("passed", F.size("traits")), can_reach_threshold),
        build_assignment,
    )
    exploded = members.where(F.col("cost").isNotNull()).withColumn(
        "step", F.explode(assignments)
    )
    return (
        exploded.withColumnRenamed("group", "parent")
        .drop("passed", "common")
        .select("*", "step.*")
    )
