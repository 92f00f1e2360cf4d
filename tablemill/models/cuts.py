"""Exact split search for open decision tree nodes, over all values of all features, using sorted prefix sums.

Each feature is bucketed once into quantile ranges. For each tree level, class counts are first aggregated by node,
feature and range, which benefits from map-side aggregation. Prefix sums of these counts give the exact information gain
at the end of each range and an upper bound on the gain within it: no interior split can exceed the gain obtained by
excluding the range's rows. Only ranges whose bound reaches the node's best gain are then sorted by value, each in its
own task and offset by its prefix sum. If every value has its own range, as is typical for encoded features, there are
no interior splits and the level needs only the first scan.

The ranges affect how work is partitioned but never which split is chosen. Only the best splits are collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, materialize
from tablemill.functions.categorical import literal_array
from tablemill.functions.numeric import finite

GAIN_TOLERANCE = 1e-12

_RANGE_KEY = ["node", "feature", "range"]


class Cut(NamedTuple):
    """A node's split feature and threshold, with the class counts of its left child."""

    node: int
    feature: int
    value: float
    left: list[int]


class SplitFinder:
    """Finds splits on weighted rows with no missing values. ``position`` is the class index, below ``n_classes``."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        position: Column,
        weight: str,
        n_classes: int,
        n_ranges: int,
    ):
        self._n_classes = n_classes
        value_cols, range_cols = (
            [f"{prefix}_{i}" for i in range(len(features))]
            for prefix in ("value", "range")
        )
        # Adding 0.0 normalises -0.0 to 0.0.
        value_exprs = [
            (finite(name) + 0.0).alias(value_col)
            for name, value_col in zip(features, value_cols)
        ]
        input_df = rows.select(
            position.alias("class"), F.col(weight).alias("weight"), *value_exprs
        )
        quantiles = input_df.approxQuantile(
            value_cols, [i / n_ranges for i in range(n_ranges + 1)], 0.25 / n_ranges
        )
        splits = [[-math.inf, *sorted(set(edges)), math.inf] for edges in quantiles]
        bucketed_df = Bucketizer(
            splitsArray=splits, inputCols=value_cols, outputCols=range_cols
        ).transform(input_df)
        array_cols = F.array(value_cols).alias("point"), F.array(range_cols).cast(
            "array<int>"
        ).alias("ranges")
        starts = [literal_array([None, *edges[1:-1]], "double") for edges in splits]
        on_edges = [
            s[F.col(r).cast("int")].eqNullSafe(F.col(v))
            for s, r, v in zip(starts, range_cols, value_cols)
        ]
        observation = Observation()
        observed_df = bucketed_df.observe(
            observation, F.bool_and(F.array_min(F.array(on_edges))).alias("on_edges")
        )
        self._rows = checkpoint(observed_df.select("class", "weight", *array_cols))
        self._has_mixed_ranges = not observation.get["on_edges"]

    def best_cuts(self, assign_node: Callable[[Column], Column]) -> list[Cut]:
        """Return the best split for each node whose gain exceeds ``GAIN_TOLERANCE``.

        ``assign_node`` maps a feature array to its node, or to null to skip the row. Gains within the tolerance of the
        maximum are tied; ties are broken by lowest feature index, then lowest threshold.
        """
        # Using explode stops Catalyst from evaluating the node expression a second time for the filter.
        assigned_df = self._rows.select(
            "*", F.explode(F.array(assign_node(F.col("point")))).alias("node")
        )
        exploded_df = assigned_df.dropna(subset="node").select(
            "*", F.posexplode("point").alias("feature", "value")
        )
        class_weights = self._each("IF(class = #, weight, 0) AS own_#")
        exploded_df = exploded_df.selectExpr(
            "node", "feature", "ranges[feature] AS range", "value", *class_weights
        )

        splits_df = self._contending_ranges(exploded_df)
        if self._has_mixed_ranges:
            candidates = materialize(splits_df)
            interior_df = self._cuts_inside(
                exploded_df, candidates.for_join().where("is_mixed")
            )
            splits_df = interior_df.unionByName(
                candidates.rows.where("NOT is_mixed").select(interior_df.columns)
            )
        by_node = Window.partitionBy("node")
        tied_df = splits_df.withColumn("best", F.max("gain").over(by_node)).where(
            (F.col("best") > GAIN_TOLERANCE)
            & (F.col("gain") >= F.col("best") - GAIN_TOLERANCE)
        )
        top_df = tied_df.withColumn(
            "place", F.row_number().over(by_node.orderBy("feature", "value"))
        ).where("place = 1")
        best_splits_df = top_df.select(
            "node", "feature", "value", F.array(self._each("left_#"))
        )
        return sorted(Cut(*row) for row in best_splits_df.collect())

    def _contending_ranges(self, exploded_df: DataFrame) -> DataFrame:
        """Return ranges that may hold the best split, with their max ``value`` and the ``gain`` and counts there."""
        range_aggs = F.max("value").alias("value"), (
            F.min("value") < F.max("value")
        ).alias("is_mixed")
        counts_df = (
            exploded_df.groupBy(_RANGE_KEY)
            .agg(*range_aggs, *self._sums())
            .repartition("node")
        )
        window_prefix = "OVER (PARTITION BY node, feature ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND"
        sums_df = counts_df.selectExpr(
            "*",
            *self._each(f"sum(own_#) {window_prefix} CURRENT ROW) AS left_#"),
            *self._each(f"sum(own_#) {window_prefix} UNBOUNDED FOLLOWING) AS total_#"),
        )
        gains_df = sums_df.withColumns(
            {
                "gain": self._gain(),
                "bound": self._gain("left_# - IF(is_mixed, own_#, 0)"),
            }
        )
        min_gain = F.greatest(
            F.max("gain").over(Window.partitionBy("node")) - 2 * GAIN_TOLERANCE,
            F.lit(0.0),
        )
        return gains_df.withColumn("floor", min_gain).where("bound > floor")

    def _cuts_inside(self, exploded_df: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the splits in each range that beat all its lower thresholds and tie with its maximum gain."""
        totals = self._each("total_#")
        offsets_df = ranges.selectExpr(
            *_RANGE_KEY, "floor", *self._each("left_# - own_# AS before_#"), *totals
        )
        counts_df = (
            exploded_df.join(offsets_df, _RANGE_KEY)
            .groupBy(*offsets_df.columns, "value")
            .agg(*self._sums())
        )
        running_window = f"OVER (PARTITION BY {', '.join(_RANGE_KEY)} ORDER BY value ROWS UNBOUNDED PRECEDING)"
        gains_df = counts_df.selectExpr(
            "*", *self._each(f"before_# + sum(own_#) {running_window} AS left_#")
        )
        gains_df = gains_df.withColumn("gain", self._gain()).where("gain > floor")

        by_value = Window.partitionBy(_RANGE_KEY).orderBy("value")
        gain = F.col("gain")
        prev_max = F.max(gain).over(by_value.rowsBetween(Window.unboundedPreceding, -1))
        max_gain = F.max(gain).over(
            by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        flagged_df = gains_df.withColumn(
            "wins",
            (gain > F.coalesce(prev_max, "floor"))
            & (gain >= max_gain - GAIN_TOLERANCE),
        )
        return flagged_df.where("wins").select(
            "node", "feature", "value", "gain", *self._each("left_#")
        )

    def _gain(self, left: str = "left_#") -> Column:
        """Return the information gain in bits per row, for child counts ``left`` and ``total_# - left_#``."""

        def weighted_entropy_sql(counts: list[str]) -> str:
            terms = [
                f"({count}) * log2(greatest({count}, 1))"
                for count in (" + ".join(counts), *counts)
            ]
            return f"({' - '.join(terms)})"

        totals = self._each("total_#")
        children = weighted_entropy_sql(self._each(f"({left})")), weighted_entropy_sql(
            self._each("(total_# - left_#)")
        )
        return F.expr(
            f"({weighted_entropy_sql(totals)} - {children[0]} - {children[1]}) / ({' + '.join(totals)})"
        )

    def _each(self, template: str) -> list[str]:
        """Expand a SQL template once per class, replacing ``#`` with the class index."""
        return [
            template.replace("#", str(class_index))
            for class_index in range(self._n_classes)
        ]

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._each("own_#")]
