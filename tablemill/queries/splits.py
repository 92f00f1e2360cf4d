"""Queries for row keys, dataset splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators import keys, splitting
from tablemill.plans.recipes import (
    BIOPSY_TRAIN_SHARE,
    RECORDED_AT,
    SHELLFISH_TRAIN_SHARE,
)
from tablemill.sources.tables import Tables


def with_row_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a stable surrogate key to the ballots, which have no primary key and may contain duplicates."""
    return keys.with_row_key(Tables(spark, sf_dir)["ballots"])


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly split the fires 60:20:20; existing rows keep their split when new rows are added."""
    return splitting.split_random(
        Tables(spark, sf_dir)["fires"].select("row_id"), "row_id"
    )


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the cars 60:20:20, stratified by class so that rare classes appear in every split."""
    cars = Tables(spark, sf_dir)["cars"].select("row_id", "acceptability")
    return splitting.split_stratified(cars, "row_id", "acceptability")


def split_ordered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the shellfish chronologically, holding out roughly the last 25% of rows."""
    shellfish = Tables(spark, sf_dir)["shellfish"].select("row_id", RECORDED_AT)
    return splitting.split_ordered(
        shellfish, [RECORDED_AT, "row_id"], SHELLFISH_TRAIN_SHARE
    ).drop(RECORDED_AT)


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign the biopsies to five folds, stratified by diagnosis."""
    biopsies = Tables(spark, sf_dir)["biopsies"].select("row_id", "diagnosis")
    return splitting.assign_folds(biopsies, "row_id", folds=5, label="diagnosis")


def split_repeated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate ten independent holdout splits of the biopsies so that metrics don't depend on a single split."""
    biopsies = Tables(spark, sf_dir)["biopsies"].select("row_id")
    return splitting.split_repeated(
        biopsies, "row_id", trials=10, train_share=BIOPSY_TRAIN_SHARE
    )
