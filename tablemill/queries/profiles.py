"""Data profiling queries that inform preprocessing decisions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import union_all
from tablemill.operators import profiles
from tablemill.plans.recipes import PERFORMANCE_EDGES, split_by_year
from tablemill.queries.inputs import get_training_rows
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    VOTE_COLUMNS,
    WEATHER_FEATURES,
    Tables,
)


def _union_per_dataset(
    dataset_names: Iterable[str], profile_fn: Callable[[str], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(name).select(F.lit(name).alias("dataset"), "*")
        for name in dataset_names
    )


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row, missing-value and exact distinct counts for every declared field in every dataset."""
    tables = Tables(spark, sf_dir)
    dataset_columns = {spec.name: spec.names() for spec in tables.catalog}
    return _union_per_dataset(
        dataset_columns,
        lambda name: profiles.profile_columns(tables[name], dataset_columns[name]),
    )


def profile_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute range, mean, standard deviation and label correlation per numeric field of the regression datasets."""
    tables = Tables(spark, sf_dir)

    def profile_dataset(name: str) -> DataFrame:
        spec = tables.catalog[name]
        return profiles.profile_numeric(
            tables[name], spec.names(kind="numeric"), spec.label
        )

    return _union_per_dataset(("shellfish", "machines", "fires"), profile_dataset)


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class counts and proportions, including misspelt labels, for each dataset used for classification."""
    tables = Tables(spark, sf_dir)
    label_columns = {
        "cars": "acceptability",
        "biopsies": "diagnosis",
        "ballots": "party",
        "shellfish": "rings",
    }
    return _union_per_dataset(
        label_columns,
        lambda name: profiles.class_distribution(tables[name], label_columns[name]),
    )


def target_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of machines in each range of published performance, empty ranges included."""
    return profiles.histogram(
        Tables(spark, sf_dir)["machines"], "prp", PERFORMANCE_EDGES
    )


def class_conditionals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the conditional probabilities P(party | vote) and P(vote | party) for each vote column."""
    conditionals = profiles.class_conditionals(
        Tables(spark, sf_dir)["ballots"], VOTE_COLUMNS, "party"
    )
    return conditionals.withColumnRenamed("value", "vote_value")


def profile_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each machine field, per split and overall, to help choose encodings."""
    columns = ("vendor", "model_name", *MACHINE_FEATURES, "prp", "erp")
    return profiles.approximate_distinct(
        split_by_year(Tables(spark, sf_dir)["machines"]), columns
    )


def profile_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the fires training split in a single scan, for imputation, clipping and outlier bounds."""
    train_df = get_training_rows(Tables(spark, sf_dir)["fires"])
    return profiles.approximate_quantiles(
        train_df, (*WEATHER_FEATURES, "area"), (1, 10, 25, 50, 75, 90, 99)
    )
