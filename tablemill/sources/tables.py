"""Schemas, column groups and readers for the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablemill.sources.catalog import Catalog, validate_choice

BIOPSY_SCORES = (
    "clump_thickness",
    "cell_size_uniformity",
    "cell_shape_uniformity",
    "marginal_adhesion",
    "epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
)
SHELLFISH_MEASUREMENTS = (
    "shell_length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
)
CAR_FEATURES = ("buying", "maint", "doors", "persons", "lug_boot", "safety")
VOTE_COLUMNS = tuple(f"vote_{number:02d}" for number in range(1, 17))
MACHINE_FEATURES = ("myct", "mmin", "mmax", "cach", "chmin", "chmax")
WEATHER_FEATURES = ("ffmc", "dmc", "dc", "isi", "temp_c", "rh", "wind", "rain")

# Biopsy diagnosis codes.
BENIGN, MALIGNANT = 2, 4


def _columns_ddl(columns: Sequence[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in columns)


SCHEMAS = {
    "cars": (
        f"row_id bigint, {_columns_ddl(CAR_FEATURES, 'string')}, acceptability string, recorded_at timestamp_ntz"
    ),
    "biopsies": (
        f"row_id bigint, sample_code bigint, {_columns_ddl(BIOPSY_SCORES, 'int')}, diagnosis int, "
        "recorded_at timestamp_ntz"
    ),
    "ballots": f"party string, {_columns_ddl(VOTE_COLUMNS, 'string')}, recorded_at timestamp_ntz",
    "shellfish": (
        f"row_id bigint, sex string, {_columns_ddl(SHELLFISH_MEASUREMENTS, 'double')}, rings int, recorded_at timestamp_ntz"
    ),
    "machines": (
        f"row_id bigint, vendor string, model_name string, {_columns_ddl(MACHINE_FEATURES, 'int')}, "
        "prp int, erp int, recorded_at timestamp_ntz"
    ),
    "fires": (
        "row_id bigint, grid_x int, grid_y int, month_name string, day_name string, ffmc double, "
        "dmc double, dc double, isi double, temp_c double, rh int, wind double, rain double, area double, "
        "recorded_at timestamp_ntz"
    ),
    "dataset_columns": (
        "field_key string, dataset string, task string, has_header boolean, field_no int, "
        "field_name string, field_type string, field_role string, field_kind string, levels array<string>, "
        "min_value double, max_value double, missing_token string"
    ),
    "raw_lines": (
        "line_id bigint, dataset string, file_name string, line_no bigint, line_text string, "
        "recorded_at timestamp_ntz"
    ),
    "biopsy_revisions": (
        "revision_id bigint, sample_code bigint, change_kind string, field_name string, new_value int, "
        "revised_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "track_files": "file_name string, file_text string",
    "model_runs": (
        "run_id bigint, model_name string, dataset string, run_mode string, fold int, "
        "metric_names array<string>"
    ),
    "predictions": (
        "entry_id bigint, run_id bigint, row_id bigint, predicted_class string, predicted_value double, "
        "scored_at timestamp_ntz"
    ),
}


class Tables:
    """Reads tables stored under a base directory as ``<name>.parquet``, either a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a Spark job for schema inference."""
        validate_choice(name, SCHEMAS, "table")
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_table(self["dataset_columns"])

    def open_dataset(self, name: str) -> DataFrame:
        """Read a dataset registered in the catalog and validate it against the declared fields."""
        spec = self.catalog[name]
        return spec.check(self.spark.read.parquet(f"{self.folder}/{name}.parquet"))
