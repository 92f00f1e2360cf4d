"""Shared DuckDB SQL fragments. Each table is exposed as a view with the same name."""

from collections.abc import Iterable

from tablemill.sources.tables import (
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    WEATHER_FEATURES,
)

WEATHER_AND_AREA = (*WEATHER_FEATURES, "area")


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@``, and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


TRAINING_FILTER = "recorded_at < TIMESTAMP '2023-01-01'"
SPLIT_EXPR = (
    "CASE WHEN year(recorded_at) < 2023 THEN 'train' WHEN year(recorded_at) = 2023 THEN 'validation' "
    "ELSE 'test' END"
)
FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END AS @"
RING_CLASS_EXPR = (
    "CASE WHEN rings <= 8 THEN 0 WHEN rings <= 10 THEN 1 WHEN rings > 10 THEN 2 END"
)

CLEAN_FIRES = f"SELECT * REPLACE ({expand_template(FINITE_OR_NULL_TEMPLATE, WEATHER_AND_AREA)}), {SPLIT_EXPR} AS split FROM fires"
CLEAN_SHELLFISH = f"SELECT * REPLACE ({expand_template(FINITE_OR_NULL_TEMPLATE, SHELLFISH_MEASUREMENTS)}), {SPLIT_EXPR} AS split FROM shellfish"
FINITE_MEASUREMENTS_FILTER = expand_template(
    "isfinite(@)", SHELLFISH_MEASUREMENTS, " AND "
)
COMPLETE_BIOPSIES = f"SELECT * FROM biopsies WHERE diagnosis IN (2, 4) AND {expand_template('@ IS NOT NULL', BIOPSY_SCORES, ' AND ')}"
SCORE_DISTANCE_EXPR = expand_template("pow(q.@::DOUBLE - t.@, 2)", BIOPSY_SCORES, " + ")

# ``lines`` holds the deduplicated raw lines with their parse outcome; ``cells`` holds the fields of accepted records.
PARSED_LINES_CTES = """
    configs AS (SELECT dataset, count(*) AS n_fields, bool_or(has_header) AS has_header
                FROM dataset_columns GROUP BY dataset),
    delivered AS (SELECT DISTINCT *, string_split(line_text, ',') AS parts FROM raw_lines),
    trimmed AS (
        SELECT line_id, recorded_at, c.*, trim(parts[field_no], ' ' || chr(9) || chr(13)) AS written
        FROM delivered JOIN dataset_columns c USING (dataset)),
    fields AS (
        SELECT *, CASE WHEN written <> '' AND written IS DISTINCT FROM missing_token THEN written END AS cell
        FROM trimmed),
    misfits AS (
        SELECT DISTINCT line_id FROM fields
        WHERE cell IS NOT NULL AND NOT CASE field_type
            WHEN 'int' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN 'double' THEN regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')
                               AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            ELSE true END),
    lines AS (
        SELECT d.*, CASE
            WHEN n_fields IS NULL THEN 'unknown_dataset'
            WHEN has_header AND line_no = 1 THEN 'header'
            WHEN coalesce(trim(line_text, ' ' || chr(9) || chr(13)), '') = '' THEN 'blank'
            WHEN len(parts) <> n_fields THEN 'field_count'
            WHEN line_id IN (FROM misfits) THEN 'bad_number'
            ELSE 'accepted' END AS outcome
        FROM delivered d LEFT JOIN configs USING (dataset)),
    cells AS (FROM fields WHERE line_id IN (SELECT line_id FROM lines WHERE outcome = 'accepted'))"""


def typed_records_sql(dataset: str, column_types: dict[str, str]) -> str:
    """Build SQL that pivots the given fields of a dataset into typed columns. Must follow ``PARSED_LINES_CTES``."""
    columns = ", ".join(
        f"(max(cell) FILTER (field_name = '{name}'))::{sql_type} AS {name}"
        for name, sql_type in column_types.items()
    )
    return f"SELECT line_id, recorded_at, {columns} FROM cells WHERE dataset = '{dataset}' GROUP BY ALL"


# The latest prediction for each run and row, joined to the row's label.
PREDICTION_PAIRS_CTES = f"""
    newest AS (FROM predictions QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY entry_id DESC) = 1),
    car_pairs AS (
        SELECT run_id, model_name, run_mode, {SPLIT_EXPR} AS split, acceptability AS label,
               predicted_class AS prediction, coalesce(acceptability = predicted_class, false)::INTEGER AS hit
        FROM newest JOIN model_runs USING (run_id) JOIN cars USING (row_id)
        WHERE dataset = 'cars' AND acceptability IS NOT NULL),
    shellfish_pairs AS (
        SELECT run_id, model_name, run_mode, {SPLIT_EXPR} AS split, rings,
               CASE WHEN isfinite(predicted_value) THEN predicted_value - rings END AS error
        FROM newest JOIN model_runs USING (run_id) JOIN shellfish USING (row_id)
        WHERE dataset = 'shellfish' AND rings IS NOT NULL)"""
