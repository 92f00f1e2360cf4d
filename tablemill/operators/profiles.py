"""Data profiling: column statistics, numeric summaries, class distributions and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import create_local_df, union_all
from tablemill.functions.numeric import bin_index, finite
from tablemill.operators.splitting import SPLIT
from tablemill.primitives.counts import VALUE, unpivot_as_text, value_counts
from tablemill.primitives.moments import summary_of

WHOLE_TABLE = "all"


def _build_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one row per column to union with the data, so that every column is reported even for empty input."""
    return create_local_df(
        df.sparkSession, [(name,) for name in columns], "field_name string"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot to long format with ``id_cols``, ``field_name`` and ``value``, a double that is never NaN."""
    structs = F.array(
        [
            F.struct(F.lit(name).alias("field_name"), finite(name).alias(VALUE))
            for name in columns
        ]
    )
    return df.select(*id_cols, F.inline(structs))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and the exact ``n_distinct`` of non-missing values for each column."""
    is_missing = F.col("is_missing")
    n_rows = F.col("n_rows")
    return (
        union_all([value_counts(df, columns), _build_placeholder_rows(df, columns)])
        .groupBy("field_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(is_missing, n_rows)).alias("n_missing"),
            F.count_if(~is_missing).alias("n_distinct"),
        )
        .fillna(0)
    )


def profile_numeric(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute each column's ``n_values, min_value, max_value, mean, sd`` and ``correlation`` with the target.

    The Pearson correlation uses rows where both values are present, and is null if either is constant on those rows.
    """
    long_df = unpivot_numeric(df, columns, finite(target).alias("target"))
    x = F.when(F.col("target").isNotNull(), F.col(VALUE))
    y = F.when(F.col(VALUE).isNotNull(), F.col("target"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return (
        union_all([long_df, _build_placeholder_rows(df, columns)])
        .groupBy("field_name")
        .agg(summary_of(VALUE).alias("summary"), correlation.alias("correlation"))
        .select("field_name", "summary.*", "correlation")
    )


def approximate_distinct(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Compute each column's exact ``n_values`` and estimated ``approx_distinct``, per ``split`` and for ``all`` rows.

    Theta sketch unions are order-independent, so the overall estimate is derived from the per-split sketches.
    With 14 bits, estimates are exact up to 16,384 distinct values and within about 0.8% above that.
    """
    hashes = [
        F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
        for name in columns
    ]
    long_df = df.select(SPLIT, *hashes).unpivot(
        SPLIT, list(columns), "field_name", VALUE
    )
    split_sketches = long_df.groupBy("field_name", SPLIT).agg(
        F.count(VALUE).alias("n_values"),
        F.theta_sketch_agg(VALUE, sketch_bits).alias("sketch"),
    )
    rollup_df = split_sketches.withColumn(
        SPLIT, F.explode(F.array(SPLIT, F.lit(WHOLE_TABLE)))
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        union_all(
            [
                rollup_df,
                _build_placeholder_rows(df, columns).withColumn(
                    SPLIT, F.lit(WHOLE_TABLE)
                ),
            ]
        )
        .groupBy("field_name", SPLIT)
        .agg(F.sum("n_values").alias("n_values"), estimate.alias("approx_distinct"))
        .fillna(0)
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute exact ``n_values`` and an approximate ``quantile`` for each column and ``percent``.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        VALUE, [percent / 100 for percent in percents], accuracy
    )
    column_stats = (
        union_all([unpivot_numeric(df, columns), _build_placeholder_rows(df, columns)])
        .groupBy("field_name")
        .agg(F.count(VALUE).alias("n_values"), quantiles.alias("quantiles"))
    )
    long_df = column_stats.select(
        "*", F.posexplode(F.lit(list(percents))).alias("place", "percent")
    )
    return long_df.select(
        "field_name",
        "percent",
        "n_values",
        F.get("quantiles", "place").alias("quantile"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return each class's ``label`` as a string, ``n_rows`` and ``share`` of labelled rows (null for a null label)."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n_rows"))
    n_labelled = F.when(F.col("label").isNotNull(), F.col("n_rows"))
    share = F.try_divide(n_labelled, counts.agg(F.sum(n_labelled)).scalar())
    return counts.select(F.col("label").cast("string"), "n_rows", share.alias("share"))


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Compute a histogram with columns ``bin, lower_edge, upper_edge, n_rows, share``.

    ``edges`` must be in ascending order. The first and last bins are unbounded.
    """
    edge_type = "int" if all(isinstance(edge, int) for edge in edges) else "double"
    ranges = zip(range(len(edges) + 1), [None, *edges], [*edges, None])
    bins = create_local_df(
        df.sparkSession,
        ranges,
        f"bin int, lower_edge {edge_type}, upper_edge {edge_type}",
    )
    counts = df.groupBy(bin_index(column, edges).alias("bin")).agg(
        F.count("*").alias("n_rows")
    )
    histogram_df = bins.join(counts, "bin", "left").fillna(0, "n_rows")
    return histogram_df.withColumn(
        "share", F.try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy()))
    )


def class_conditionals(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute ``n_rows, p_class_given_value, p_value_given_class`` for each column, ``value`` and class.

    Null is treated as a distinct value, and value-class combinations with a zero count are included.
    The counts take a single scan, and everything else is derived from them.
    """
    labelled_df = df.where(F.col(label).isNotNull())
    counts = (
        unpivot_as_text(labelled_df, columns, [label])
        .groupBy("field_name", VALUE, label)
        .count()
    )
    value_totals = counts.groupBy("field_name", VALUE).agg(
        F.sum("count").alias("value_total")
    )
    class_totals = counts.groupBy("field_name", label).agg(
        F.sum("count").alias("class_total")
    )
    n_rows = F.coalesce(F.sum("count"), F.lit(0))
    return (
        union_all([counts, value_totals.join(class_totals, "field_name")])
        .groupBy("field_name", VALUE, label)
        .agg(
            n_rows.alias("n_rows"),
            (n_rows / F.max("value_total")).alias("p_class_given_value"),
            (n_rows / F.max("class_total")).alias("p_value_given_class"),
        )
    )
