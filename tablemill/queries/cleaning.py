"""Queries for missing values, outliers and domain violations. All statistics are fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import union_all
from tablemill.operators.domains import find_violations
from tablemill.operators.missing import (
    DropMissing,
    FillMissing,
    GroupMeanImputer,
    MedianImputer,
    ModeImputer,
    fill_and_count,
)
from tablemill.operators.outliers import (
    QuantileClipper,
    QuartileOutliers,
    ZScoreOutliers,
)
from tablemill.plans.recipes import is_training_row
from tablemill.queries.inputs import fit_and_transform, get_training_rows
from tablemill.sources.tables import MACHINE_FEATURES, WEATHER_FEATURES, Tables

KEYED_DATASETS = ("cars", "biopsies", "shellfish", "machines", "fires")


def drop_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep fire records with at least 11 of 13 fields present, and flag the complete ones."""
    fires = Tables(spark, sf_dir)["fires"]
    rule = DropMissing(
        ("grid_x", "grid_y", "month_name", "day_name", *WEATHER_FEATURES, "area"),
        min_present=11,
    )
    filtered_df = fires.where(rule.keeps(fires)).select(
        "row_id", rule.n_present(fires).alias("n_present")
    )
    return filtered_df.withColumn("complete", F.col("n_present") == len(rule.columns))


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute temperature, humidity and wind with monthly means, since all three are seasonal."""
    fires = Tables(spark, sf_dir)["fires"]
    columns = ("temp_c", "rh", "wind")
    imputer = GroupMeanImputer(columns, by="month_name").fit(get_training_rows(fires))
    return fill_and_count(fires, imputer, columns).select(
        "row_id", *columns, "n_filled"
    )


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute all weather features with exact medians, which are robust to sentinel values and long tails."""
    return fit_and_transform(
        MedianImputer(WEATHER_FEATURES), Tables(spark, sf_dir)["fires"]
    ).select("row_id", *WEATHER_FEATURES)


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute machine vendor, cache and channels with the mode, since a mean is not meaningful for them."""
    machines = Tables(spark, sf_dir)["machines"]
    columns = ("vendor", "cach", "chmin")
    imputer = ModeImputer(columns).fit(get_training_rows(machines))
    return fill_and_count(machines, imputer, columns).select(
        "row_id", *columns, "n_filled"
    )


def impute_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute month, wind and rain in the fires table with constants, and add missing-value indicators."""
    imputer = FillMissing(
        {"month_name": "missing", "wind": 0.0, "rain": 0.0}, indicators=True
    )
    return imputer.transform(
        Tables(spark, sf_dir)["fires"].select("row_id", *imputer.values)
    )


def outliers_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weather and area values more than three standard deviations from their column mean."""
    fires = Tables(spark, sf_dir)["fires"]
    return (
        ZScoreOutliers((*WEATHER_FEATURES, "area"))
        .fit(get_training_rows(fires))
        .outlying_cells(fires, "row_id")
    )


def outliers_iqr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag machine features outside the IQR fences. Only training rows with outliers are marked for removal."""
    machines = Tables(spark, sf_dir)["machines"]
    flagged_df = (
        QuartileOutliers(MACHINE_FEATURES)
        .fit(get_training_rows(machines))
        .flag(machines)
    )
    should_keep = ~is_training_row() | (F.col("n_outliers") == 0)
    return flagged_df.select(
        "row_id", "n_outliers", "outlier_fields", should_keep.alias("kept")
    )


def outliers_clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip the long-tailed columns of the fires table to their 1st and 99th percentiles."""
    columns = ("dmc", "isi", "temp_c", "area")
    return fit_and_transform(
        QuantileClipper(columns), Tables(spark, sf_dir)["fires"]
    ).select("row_id", *columns)


def domain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each value in the keyed datasets outside its declared levels or range, with the violated rule."""
    tables = Tables(spark, sf_dir)

    def find_dataset_violations(dataset: str) -> DataFrame:
        violations_df = find_violations(
            tables[dataset], tables.catalog[dataset].fields, "row_id"
        )
        return violations_df.select(F.lit(dataset).alias("dataset"), "*")

    return union_all(map(find_dataset_violations, KEYED_DATASETS))
