"""ROC and precision-recall curves at every threshold, scaling to any number of distinct scores per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.execution import checkpoint, materialize
from tablemill.functions.numeric import finite
from tablemill.primitives.lookup import lookup_join
from tablemill.primitives.ranking import group_key, add_running_sums


def threshold_curve(
    pairs_df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct score, classifying pairs at or above that ``threshold`` as positive.

    The output includes ``threshold_rank`` (1 for the highest), ``true_positives``, ``false_positives``, ``recall``,
    ``false_positive_rate``, ``precision`` and the group's exact ``auc``: the probability that a random positive scores
    higher than a random negative, with ties counting half. Ratios with a zero denominator are null. Pairs without a
    finite score or a known class are dropped.
    """
    scored_df = pairs_df.select(
        *by, finite(score_col).alias("threshold"), is_positive.alias("_is_positive")
    )
    positive = F.col("_is_positive")
    tp_delta = F.col("_positives")
    fp_delta = F.col("_negatives")
    by_threshold = scored_df.dropna(subset=["threshold", "_is_positive"]).groupBy(
        *by, "threshold"
    )
    counts_df = by_threshold.agg(
        F.count_if(positive).alias("_positives"),
        F.count_if(~positive).alias("_negatives"),
    )
    increments = {
        "threshold_rank": F.lit(1),
        "true_positives": tp_delta,
        "false_positives": fp_delta,
    }
    curve_df = checkpoint(
        add_running_sums(counts_df, by, [F.desc("threshold")], increments).withColumn(
            "_curve", group_key(by)
        )
    )

    tp = F.col("true_positives")
    fp = F.col("false_positives")
    total_positives = F.col("total_true_positives")
    total_negatives = F.col("total_false_positives")
    trapezoid_area = F.try_divide(fp_delta, total_negatives) * F.try_divide(
        tp - tp_delta / 2, total_positives
    )
    auc_lookup = materialize(
        curve_df.groupBy("_curve").agg(F.sum(trapezoid_area).alias("auc"))
    )
    return lookup_join(curve_df, auc_lookup, ["_curve"]).select(
        *by,
        "threshold_rank",
        "threshold",
        tp,
        fp,
        F.try_divide(tp, total_positives).alias("recall"),
        F.try_divide(fp, total_negatives).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
        "auc",
    )
