"""Read comma-separated text files and parse their lines into typed records or rejects.

Fields are unquoted and are trimmed of spaces, tabs and CR. An empty value or the field's missing token is parsed as
null. Spark's CSV reader is unsuitable: its null token applies to all columns, whereas ``?`` is a valid
vote in one dataset and a missing value in the others. It also accepts numbers such as ``NaN`` and ``1e3``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.categorical import literal_array
from tablemill.functions.numeric import is_finite
from tablemill.functions.sql_text import identifier, string_literal
from tablemill.primitives.ranking import POSITION_COL, add_scan_order_row_numbers
from tablemill.sources.catalog import DatasetSpec, Field

ACCEPTED = "accepted"
HEADER = "header"
LINE_KEY = ("line_id", "file_name", "line_no")
REJECT_SCHEMA = (
    "line_id bigint, dataset string, file_name string, line_no bigint, recorded_at timestamp_ntz, "
    "line_text string, outcome string"
)

_LINEAGE_COLUMN_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "recorded_at": "timestamp_ntz",
}
_PADDING_CHARS = " \t\r"
_PADDING_PATTERN = r"[ \t\r]"
_DELIMITER_PATTERN = (
    f"(?:(?<!{_PADDING_PATTERN}){_PADDING_PATTERN}++)?,{_PADDING_PATTERN}*+"
)
_NUMBER_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?+",
}
# Numbers with fewer than ten digits can't overflow any supported type, so most lines skip the range check.
_LONG_NUMBER_PATTERN = "[0-9]{10}"


def extract_path_suffix(uri: Column, num_segments: int) -> Column:
    """Return the last ``num_segments`` path segments of a file URI, URL-decoded."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -num_segments), F.lit("+"), F.lit("%2B"))
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read files laid out as ``<directory>/<dataset>/<file>`` with :func:`read_text_files`."""
    return read_text_files(spark, f"{directory}/*")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the ``raw_lines`` schema, using each file's parent directory as its dataset name.

    Line numbers stay correct when a large file is split across tasks. ``line_id`` is a hash of file name, line
    number and text, so appending to a file preserves existing IDs, while changed lines in an overwritten file
    get new IDs. ``recorded_at`` is the file's modification time in UTC.
    """
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines_df = spark.read.text(path, lineSep="\n").select(
        extract_path_suffix(F.col("_metadata.file_path"), 2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("recorded_at"),
    )
    return add_scan_order_row_numbers(
        lines_df, ["file_name"], F.col("block_start")
    ).rows.select(
        F.xxhash64("file_name", POSITION_COL, "line_text").alias("line_id"),
        F.substring_index("file_name", "/", 1).alias("dataset"),
        "file_name",
        F.col(POSITION_COL).alias("line_no"),
        "line_text",
        "recorded_at",
    )


def get_dataset_lines(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return one dataset's deduplicated lines with their ``outcome``."""
    return classify_lines(
        lines_df.where(F.col("dataset") == spec.name).distinct(), [spec]
    )


def classify_lines(lines_df: DataFrame, specs: Iterable[DatasetSpec]) -> DataFrame:
    """Add an ``outcome`` column that classifies each line, for all datasets in one pass.

    The outcome is the first match among ``unknown_dataset``, ``header``, ``blank``, ``field_count``,
    ``bad_number`` and ``accepted``. Levels and valid ranges aren't checked here.
    """
    outcomes = [
        F.when(F.col("dataset") == spec.name, _classify_line(spec)) for spec in specs
    ]
    return lines_df.withColumn(
        "outcome", F.coalesce(*outcomes, F.lit("unknown_dataset"))
    )


def records(classified: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse a dataset's accepted lines into typed rows, with lineage columns followed by the declared fields."""
    accepted_df = classified.where(
        (F.col("dataset") == spec.name) & (F.col("outcome") == ACCEPTED)
    )
    field_exprs = []
    for position, field in enumerate(spec.fields):
        cell_expr = f"get(cells, {position})"
        missing_token = string_literal(field.missing_token or "")
        field_exprs.append(
            f"try_cast(IF({cell_expr} IN ('', {missing_token}), NULL, {cell_expr}) AS {field.type}) {identifier(field.name)}"
        )
    return accepted_df.withColumn(
        "cells", _split_and_trim(F.col("line_text"))
    ).selectExpr(*_LINEAGE_COLUMN_TYPES, *field_exprs)


def record_schema(spec: DatasetSpec) -> str:
    """Return the output schema of :func:`records` as a DDL string."""
    column_types = {
        **_LINEAGE_COLUMN_TYPES,
        **{field.name: field.type for field in spec.fields},
    }
    return ", ".join(
        f"{identifier(name)} {sql_type}" for name, sql_type in column_types.items()
    )


def set_aside(classified: DataFrame) -> DataFrame:
    """Return all lines that were not accepted, with their raw text and the reason in ``outcome``."""
    return classified.where(F.col("outcome") != ACCEPTED)


def _classify_line(spec: DatasetSpec) -> Column:
    text = F.col("line_text")
    is_well_formed = text.rlike(
        r"\A" + ",".join(map(_field_pattern, spec.fields)) + r"\z"
    )
    return (
        F.when(F.lit(spec.has_header) & (F.col("line_no") == 1), HEADER)
        .when(text.isNull() | text.rlike(rf"\A{_PADDING_PATTERN}*+\z"), "blank")
        .when(
            is_well_formed
            & (
                ~text.rlike(_LONG_NUMBER_PATTERN)
                | _numbers_in_range(_split_and_trim(text), spec)
            ),
            ACCEPTED,
        )
        .when(F.size(F.split(text, ",")) != len(spec.fields), "field_count")
        .otherwise("bad_number")
    )


def _field_pattern(field: Field) -> str:
    if field.type == "string":
        return "[^,]*+"
    token_pattern = (
        "" if field.missing_token is None else "|" + re.escape(field.missing_token)
    )
    return f"{_PADDING_PATTERN}*+(?:{_NUMBER_PATTERNS[field.type]}{token_pattern})?{_PADDING_PATTERN}*+"


def _numbers_in_range(cells: Column, spec: DatasetSpec) -> Column:
    """Check that no number in a well-formed line overflows its type. Using ``zip_with`` keeps the generated code small."""

    def is_in_range(cell: Column, field: Column) -> Column:
        parsed_value = F.when(field["type"] == "string", 0)
        for sql_type in _NUMBER_PATTERNS:
            parsed_value = parsed_value.when(
                field["type"] == sql_type, cell.try_cast(sql_type)
            )
        return cell.isin("", field["token"]) | is_finite(parsed_value).eqNullSafe(True)

    field_metadata = [
        {"type": field.type, "token": field.missing_token or ""}
        for field in spec.fields
    ]
    return F.array_min(
        F.zip_with(
            cells,
            literal_array(field_metadata, "struct<type: string, token: string>"),
            is_in_range,
        )
    )


def _split_and_trim(line: Column) -> Column:
    """Split a line into trimmed fields. Most lines have no inner whitespace and use the much faster plain comma split."""
    trimmed = F.btrim(line, F.lit(_PADDING_CHARS))
    return F.when(
        trimmed.rlike(_PADDING_PATTERN), F.split(trimmed, _DELIMITER_PATTERN)
    ).otherwise(F.split(trimmed, ","))
