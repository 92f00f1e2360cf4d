"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # HotSpot doesn't JIT-compile methods above this size, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write the three split partitions concurrently to avoid a sort in every task.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Folds, trials and micro-batches repeat the same plans, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("tablemill").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
