"""Parse character grids such as race track maps: a ``rows,cols`` header followed by a body of those dimensions.

Each file is one row with ``file_name`` and ``file_text``. Validation and parsing require no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.execution import create_local_df
from tablemill.sources.delimited import extract_path_suffix

# Valid track map characters by cell type.
CELL_KINDS = {"wall": "#", "track": ".", "start": "S", "finish": "F"}
STATUS_OK = "ok"
STATUS_BAD_CELL = "bad_cell"

_HEADER_PATTERN = r"\A([0-9]{1,9}),([0-9]{1,9})\z"


def read_grid_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every file in a directory into a DataFrame with the ``track_files`` schema.

    Spark returns no row for zero-byte files, so they are added from its file listing. This lookup runs only when
    there are fewer rows than files, and does not shuffle file contents.
    """
    raw_df = spark.read.text(input_dir, wholetext=True)
    files_df = raw_df.select(
        extract_path_suffix(F.col("_metadata.file_path"), 1), "value"
    ).toDF("file_name", "file_text")
    non_empty_df = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select(extract_path_suffix(F.col("_metadata.file_path"), 1))
    )
    if non_empty_df.count() == len(raw_df._jdf.inputFiles()):
        return files_df
    listing_df = create_local_df(
        spark, [(uri,) for uri in raw_df.inputFiles()], "uri string"
    )
    return files_df.union(
        listing_df.select(extract_path_suffix(F.col("uri"), 1))
        .subtract(non_empty_df)
        .withColumn("file_text", F.lit(""))
    )


def validate_grids(files_df: DataFrame) -> DataFrame:
    """Add the declared ``n_rows`` and ``n_cols``, the ``body`` lines and a validation ``status`` to each file.

    The status is the first match among ``empty``, ``bad_header``, ``bad_size``, ``bad_cell`` and ``ok``.
    Lines may end in LF or CRLF, and trailing empty lines are ignored.
    """
    text, body = F.col("text"), F.col("body")
    header = F.substring_index(text, "\n", 1)
    normalized_text = F.replace(F.col("file_text"), F.lit("\r\n"), F.lit("\n"))
    lines = F.split(text, "\n")
    parsed_df = files_df.withColumn(
        "text", F.rtrim(normalized_text, F.lit("\n"))
    ).withColumns(
        {
            "n_rows": F.regexp_extract(header, _HEADER_PATTERN, 1).try_cast("int"),
            "n_cols": F.regexp_extract(header, _HEADER_PATTERN, 2).try_cast("int"),
            "body": F.slice(lines, 2, F.size(lines)),
        }
    )
    has_width_mismatch = F.exists(body, lambda line: F.length(line) != F.col("n_cols"))
    status = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(F.col("n_rows").isNull(), "bad_header")
        .when((F.size(body) != F.col("n_rows")) | has_width_mismatch, "bad_size")
        .when(
            F.array_join(body, "").rlike(f"[^{''.join(CELL_KINDS.values())}]"),
            STATUS_BAD_CELL,
        )
        .otherwise(STATUS_OK)
    )
    # The explode blocks predicate pushdown on status, which would repeat the parsing for every line.
    return parsed_df.withColumn("status", F.explode(F.array(status))).drop("text")


def has_declared_size() -> Column:
    """Return whether a validated grid matches its declared dimensions, regardless of its cell values."""
    return F.col("status").isin(STATUS_OK, STATUS_BAD_CELL)


def explode_grid_cells(grids_df: DataFrame) -> DataFrame:
    """Explode validated grids into one row per cell: ``file_name, row_idx, col_idx, cell``, indexed from 0."""
    lines_df = grids_df.select(
        "file_name", F.posexplode("body").alias("row_idx", "line")
    )
    return lines_df.select(
        "file_name",
        "row_idx",
        F.posexplode(F.split("line", "")).alias("col_idx", "cell"),
    )


def summarize_grids(grids_df: DataFrame) -> DataFrame:
    """Return each grid's validation status and, for valid grids, the dimensions and cell counts by type."""
    text = F.col("file_text")
    is_valid = F.col("status") == STATUS_OK
    size_cols = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("n_rows", "n_cols")
    ]
    count_cols = [
        F.when(
            is_valid,
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character))),
        )
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind, character in CELL_KINDS.items()
    ]
    return grids_df.select("file_name", "status", *size_cols, *count_cols)
