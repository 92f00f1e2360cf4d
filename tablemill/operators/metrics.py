"""Evaluation metrics computed from labels and predictions, with optional grouping columns.

Label/prediction pairs without a label are excluded. In classification, a null prediction counts as incorrect.
In regression, pairs without a finite prediction are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablemill.execution import union_all
from tablemill.functions.numeric import is_finite, ratio_or_zero
from tablemill.sources.catalog import CLASSIFICATION, REGRESSION, validate_choice

PREDICTION = "prediction"
PROBABILITIES = "probabilities"
_MIN_PROBABILITY = 1e-15

PairExpression = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Metric:
    """An aggregate over labels and predictions. ``accepts`` optionally filters the pairs that are valid for the task.

    For excluded pairs, ``aggregate`` receives null in both arguments. It may also read the additional model output
    columns listed in ``reads``.
    """

    task: str
    aggregate: PairExpression
    higher_is_better: bool = False
    accepts: PairExpression | None = None
    reads: Sequence[str] = ()

    def uses(self, label: Column, prediction: Column) -> Column:
        is_valid = (
            label.isNotNull()
            if self.task == CLASSIFICATION
            else is_finite(label) & is_finite(prediction)
        )
        return is_valid & self.accepts(label, prediction) if self.accepts else is_valid

    def n_pairs(self, label: Column, prediction: Column) -> Column:
        return F.count_if(self.uses(label, prediction))

    def value(self, label: Column, prediction: Column) -> Column:
        is_used = self.uses(label, prediction)
        if self.task == REGRESSION:
            label = label.cast("double")
            prediction = prediction.cast("double")
        return self.aggregate(F.when(is_used, label), F.when(is_used, prediction)).cast(
            "double"
        )


def _accuracy(label: Column, prediction: Column) -> Column:
    return F.try_divide(F.count_if(label == prediction), F.count(label))


def _error_rate(label: Column, prediction: Column) -> Column:
    return F.try_divide(
        F.count(label) - F.count_if(label == prediction), F.count(label)
    )


def _mse(label: Column, prediction: Column) -> Column:
    return F.avg((prediction - label) * (prediction - label))


def _r2(label: Column, prediction: Column) -> Column:
    return F.when(
        F.min(label) < F.max(label),
        1 - F.try_divide(_mse(label, prediction), F.var_pop(label)),
    )


def _relative_deviation(label: Column, prediction: Column) -> Column:
    return F.avg(F.abs(F.try_divide(prediction - label, label)))


METRICS = {
    "accuracy": Metric(CLASSIFICATION, _accuracy, higher_is_better=True),
    "error_rate": Metric(CLASSIFICATION, _error_rate),
    "mse": Metric(REGRESSION, _mse),
    "rmse": Metric(
        REGRESSION, lambda label, prediction: F.sqrt(_mse(label, prediction))
    ),
    "mae": Metric(
        REGRESSION, lambda label, prediction: F.avg(F.abs(prediction - label))
    ),
    "r2": Metric(REGRESSION, _r2, higher_is_better=True),
    "relative_deviation": Metric(
        REGRESSION, _relative_deviation, accepts=lambda label, _: label != 0
    ),
}


def _log_loss(label: Column, _: Column) -> Column:
    probability = F.greatest(
        F.try_element_at(PROBABILITIES, label), F.lit(_MIN_PROBABILITY)
    )
    return F.avg(F.when(label.isNotNull(), -F.log(probability)))


# Requires per-class ``probabilities``. A missing or near-zero probability is clipped, giving a loss of about 34.5.
LOG_LOSS = Metric(CLASSIFICATION, _log_loss, reads=(PROBABILITIES,))


def build_macro_metrics(classes: Sequence[str]) -> dict[str, Metric]:
    """Build macro-averaged precision, recall and F1, which weight all classes equally.

    Only those ``classes`` that occur as a label or a prediction are included. 0/0 is treated as 0.
    """

    def build_metric(label_weight: int, prediction_weight: int) -> Metric:
        def aggregate(label: Column, prediction: Column) -> Column:
            total = n_classes = F.lit(0)
            for name in classes:
                is_label = label.cast("string") == name
                is_predicted = prediction.cast("string") == name
                weighted_tp = (label_weight + prediction_weight) * F.count_if(
                    is_label & is_predicted
                )
                support = F.count_if(is_label)
                n_predicted = F.count_if(is_predicted)
                total += ratio_or_zero(
                    weighted_tp,
                    label_weight * support + prediction_weight * n_predicted,
                )
                n_classes += F.signum(support + n_predicted)
            return F.try_divide(total, n_classes)

        return Metric(CLASSIFICATION, aggregate, higher_is_better=True)

    return {
        "macro_precision": build_metric(0, 1),
        "macro_recall": build_metric(1, 0),
        "macro_f1": build_metric(1, 1),
    }


def named_metrics(*names: str) -> dict[str, Metric]:
    for name in names:
        validate_choice(name, METRICS, "metric")
    return {name: METRICS[name] for name in names}


def build_metric_columns(
    metrics: Mapping[str, Metric], label: str, prediction: str = PREDICTION
) -> list[Column]:
    """Return one aggregate expression per metric, aliased to the metric name."""
    return [
        metric.value(F.col(label), F.col(prediction)).alias(name)
        for name, metric in metrics.items()
    ]


def _aggregate_long_format(
    grouped: GroupedData,
    label: Column,
    metrics: Mapping[str, Metric],
    *extra_aggs: Column,
) -> DataFrame:
    pair = label, F.col(PREDICTION)
    entries = [
        F.struct(F.lit(name), metric.n_pairs(*pair), metric.value(*pair))
        for name, metric in metrics.items()
    ]
    aggregated_df = grouped.agg(F.array(entries).alias("_metrics"), *extra_aggs)
    exploded_metrics = F.inline("_metrics").alias("metric", "n_pairs", "metric_value")
    return aggregated_df.select(
        [
            exploded_metrics if name == "_metrics" else name
            for name in aggregated_df.columns
        ]
    )


def score(
    scored: DataFrame, label: str, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics in one aggregation, in long format: the ``by`` columns, ``metric, n_pairs, metric_value``."""
    return _aggregate_long_format(scored.groupBy(*by), F.col(label), metrics)


def evaluate(
    labels_df: DataFrame,
    predictions_df: DataFrame,
    key: str,
    label: str,
    metrics: Mapping[str, Metric],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join labels and predictions on their unique ``key`` and compute metrics as in :func:`score`.

    ``by`` names columns of ``labels_df``. ``n_unscored`` counts labelled rows with no matching prediction row,
    and ``n_unknown`` counts predictions with no matching row in ``labels_df``.
    """
    actual_df = labels_df.select(key, label, *by, F.lit(True).alias("_known"))
    scored = predictions_df.select(key, PREDICTION, F.lit(True).alias("_scored"))
    return _aggregate_long_format(
        actual_df.join(scored, key, "full").groupBy(*by),
        F.when(F.col("_scored"), F.col(label)),
        metrics,
        F.count_if(F.col(label).isNotNull() & F.col("_scored").isNull()).alias(
            "n_unscored"
        ),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
    )


def accuracy_table(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_pairs, n_correct, accuracy, error_rate`` for each group with labelled rows."""
    return (
        scored.where(F.col(label).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col(label) == F.col(PREDICTION)).alias("n_correct"),
            *build_metric_columns(named_metrics("accuracy", "error_rate"), label),
        )
    )


def regression_table(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_skipped`` (no finite prediction), ``n_used, mse, rmse, mae, r2`` for each group with finite labels."""
    n_used = F.count_if(is_finite(F.col(PREDICTION)))
    return (
        scored.where(is_finite(F.col(label)))
        .groupBy(*by)
        .agg(
            (F.count("*") - n_used).alias("n_skipped"),
            n_used.alias("n_used"),
            *build_metric_columns(named_metrics("mse", "rmse", "mae", "r2"), label),
        )
    )


def relative_deviation_table(scored: DataFrame, label: str, by: str) -> DataFrame:
    """Return the mean of ``|prediction - label| / |label|`` per group (``scope`` is ``by``) and overall (``all``).

    ``n_missing`` counts rows missing either value, ``n_zero`` those with a zero label, and ``n_used`` the rest.
    """
    metric = METRICS["relative_deviation"]
    pair = (F.col(label), F.col(PREDICTION))
    n_finite = METRICS["mae"].n_pairs(*pair)
    n_used = metric.n_pairs(*pair)
    per_group_df = scored.groupBy(by).agg(
        (F.count("*") - n_finite).alias("n_missing"),
        (n_finite - n_used).alias("n_zero"),
        n_used.alias("n_used"),
        metric.value(*pair).alias("relative_deviation"),
    )
    overall_df = per_group_df.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_missing", "n_zero", "n_used")
        ],
        F.try_divide(
            F.sum(F.col("relative_deviation") * F.col("n_used")), F.sum("n_used")
        ).alias("relative_deviation"),
    )
    return union_all(
        df.select(F.lit(scope).alias("scope"), "*")
        for scope, df in ((by, per_group_df), ("all", overall_df))
    )


def _count_confusion_cells(
    scored: DataFrame, label: str, by: Sequence[str]
) -> DataFrame:
    """Return ``_group, label, prediction, n_pairs`` for non-empty cells. ``_group`` is a null-safe join key."""
    group_key = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    pairs_df = scored.where(F.col(label).isNotNull()).select(
        *by, F.col(label).alias("label"), PREDICTION
    )
    counts_df = pairs_df.groupBy(*by, "label", PREDICTION).agg(
        F.count("*").alias("n_pairs")
    )
    return counts_df.select(group_key.alias("_group"), "label", PREDICTION, "n_pairs")


def confusion_matrix(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``label, prediction, n_pairs`` for every pair of classes in each group, including zero counts.

    Groups with null predictions also get a null-prediction row for each label. Zero-count cells are generated
    from the aggregated counts, so the cost after counting depends only on the output size.
    """
    counts_df = _count_confusion_cells(scored, label, by)
    classes_df = counts_df.select(
        "_group", F.explode(F.array("label", PREDICTION)).alias("class")
    ).distinct()
    labels_df = classes_df.dropna(subset="class").withColumnRenamed("class", "label")
    grid_df = labels_df.join(
        classes_df.withColumnRenamed("class", PREDICTION), "_group"
    )
    grouped = counts_df.unionByName(grid_df.withColumn("n_pairs", F.lit(0))).groupBy(
        "_group", "label", PREDICTION
    )
    totals_df = grouped.agg(F.sum("n_pairs").alias("n_pairs"))
    return totals_df.select(
        *[F.col("_group")[name].alias(name) for name in by],
        "label",
        PREDICTION,
        "n_pairs",
    )


def precision_recall(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``scope, class_name, support, precision, recall, f1`` for scopes ``class``, ``macro`` and ``weighted``.

    A group's classes are all values that occur as a label or a prediction. 0/0 is treated as 0.
    """
    n = F.col("n_pairs")
    actual = F.col("label")
    predicted = F.col(PREDICTION)
    class_name = F.col("class_name")
    class_cells_df = _count_confusion_cells(scored, label, by).withColumn(
        "class_name",
        F.explode(F.array_distinct(F.array_compact(F.array(actual, predicted)))),
    )
    true_positives = F.sum(F.when(actual == predicted, n).otherwise(0))
    support = F.sum(F.when(actual == class_name, n).otherwise(0))
    n_predicted = F.sum(F.when(predicted == class_name, n).otherwise(0))
    per_class_df = class_cells_df.groupBy("_group", class_name).agg(
        support.alias("support"),
        ratio_or_zero(true_positives, n_predicted).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        ratio_or_zero(2 * true_positives, n_predicted + support).alias("f1"),
    )

    metric_names = ("precision", "recall", "f1")

    def average_metrics(scope: str, weight: Column) -> Column:
        means = [
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
            for name in metric_names
        ]
        return F.struct(
            F.lit(scope).alias("scope"), F.sum("support").alias("support"), *means
        )

    averages = F.array(
        average_metrics("macro", F.lit(1)),
        average_metrics("weighted", F.col("support")),
    )
    averages_df = (
        per_class_df.groupBy("_group")
        .agg(averages.alias("_means"))
        .select("_group", F.inline("_means"))
    )
    return union_all(
        [per_class_df.withColumn("scope", F.lit("class")), averages_df]
    ).select(
        *[F.col("_group")[column].alias(column) for column in by],
        "scope",
        class_name,
        "support",
        *metric_names,
    )


# Reports that a classification run can save alongside its metrics, and the config names that request them.
REPORTS = {"class_metrics": precision_recall, "confusion_matrix": confusion_matrix}
REPORT_BY_METRIC = dict.fromkeys(("precision", "recall", "f1"), "class_metrics") | {
    "confusion_matrix": "confusion_matrix"
}


def with_mean_and_sd(
    scores_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``mean_<value_col>`` and ``sd_<value_col>`` per group to a table with one row per fold or trial."""
    window = Window.partitionBy(*by)
    stats = {
        f"mean_{value_col}": F.avg(value_col),
        f"sd_{value_col}": F.stddev_samp(value_col),
    }
    return scores_df.withColumns(
        {name: statistic.over(window) for name, statistic in stats.items()}
    )
