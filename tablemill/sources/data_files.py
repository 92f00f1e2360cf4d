"""File-based datasets: a config in ``<path>.config`` and delimited text in ``<path>.data``.

The config is JSON with the ``name``, ``task``, ``fields`` and ``has_header`` of a :class:`DatasetSpec`. An optional
``run`` section holds the dataset's training settings, using model config keys such as ``split`` and ``stages``.
The data path may also be a directory of files, which are read in file name order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.sources.catalog import DatasetSpec, Field
from tablemill.sources.delimited import read_text_files
from tablemill.sources.storage import Location


class DataFiles:
    def __init__(self, spark: SparkSession, path: str):
        self.config = Location(spark, f"{path}.config")
        self.data = Location(spark, f"{path}.data")

    def describe(
        self, spec: DatasetSpec, run_config: Mapping[str, Any] | None = None
    ) -> None:
        """Create the config file from a dataset spec and an optional run config."""
        self.config.create_text(
            json.dumps({**asdict(spec), "run": run_config or {}}, indent=2)
        )

    def read_config(self) -> tuple[DatasetSpec, dict[str, Any]]:
        """Parse the config file and return the dataset spec and run config."""
        if not self.config.exists() or not self.data.exists():
            raise ConfigError(
                f"a dataset needs both {self.config.path} and {self.data.path}"
            )
        try:
            raw_config = json.loads(self.config.read_text())
            run_config = raw_config.pop("run", {})
            fields = tuple(
                Field(**field | {"levels": _parse_levels(field)})
                for field in raw_config.pop("fields")
            )
            return DatasetSpec(fields=fields, **raw_config), run_config
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise ConfigError(
                f"{self.config.path} doesn't describe a dataset: {error!r}"
            ) from error

    def lines(self, dataset: str) -> DataFrame:
        """Read the data into a DataFrame with the ``raw_lines`` schema."""
        return read_text_files(self.data.spark, self.data.path).withColumn(
            "dataset", F.lit(dataset)
        )


def _parse_levels(field: Mapping[str, Any]) -> tuple[str, ...] | None:
    return None if field.get("levels") is None else tuple(field["levels"])
