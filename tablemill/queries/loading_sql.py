"""DuckDB reference SQL for the ingestion and merge queries."""

from tablemill.queries.shared_sql import (
    PARSED_LINES_CTES,
    WEATHER_AND_AREA,
    expand_template,
    typed_records_sql,
)
from tablemill.sources.tables import MACHINE_FEATURES, BIOPSY_SCORES

_FIRE_TYPES = {
    "grid_x": "INTEGER",
    "grid_y": "INTEGER",
    "month_name": "VARCHAR",
    "day_name": "VARCHAR",
    **dict.fromkeys(WEATHER_AND_AREA, "DOUBLE"),
    "rh": "INTEGER",
}
_MACHINE_NUMERIC_COLUMNS = (*MACHINE_FEATURES, "prp", "erp")
_MACHINE_TYPES = {
    "vendor": "VARCHAR",
    "model_name": "VARCHAR",
    **dict.fromkeys(_MACHINE_NUMERIC_COLUMNS, "INTEGER"),
}
_UPDATABLE_COLUMNS = (*BIOPSY_SCORES, "diagnosis")

_VALIDATED_GRIDS_CTES = """
    texts AS (SELECT file_name, rtrim(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS text
              FROM track_files),
    parsed AS (
        SELECT *, string_split(text, chr(10))[1] AS header, string_split(text, chr(10))[2:] AS body,
               try_cast(split_part(header, ',', 1) AS INTEGER) AS height,
               try_cast(split_part(header, ',', 2) AS INTEGER) AS width
        FROM texts),
    checked AS (
        SELECT *, CASE
            WHEN coalesce(text, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match(header, '[0-9]{1,9},[0-9]{1,9}') THEN 'bad_header'
            WHEN len(body) <> height OR len([l FOR l IN body IF length(l) <> width]) > 0 THEN 'bad_size'
            WHEN len([l FOR l IN body IF regexp_matches(l, '[^#.SF]')]) > 0 THEN 'bad_cell'
            ELSE 'ok' END AS status
        FROM parsed)"""

PARSED_FIRES = f"WITH {PARSED_LINES_CTES} SELECT * EXCLUDE (recorded_at) FROM ({typed_records_sql('fires', _FIRE_TYPES)})"

MACHINES_BY_ROLE = f"""
SELECT row_id, model_name AS record_name,
       CASE WHEN {expand_template("@ IS NOT NULL", MACHINE_FEATURES, " AND ")}
            THEN [{expand_template("@::DOUBLE", MACHINE_FEATURES)}] END AS features,
       prp::DOUBLE AS label
FROM machines
"""

GRID_CELLS = f"""
WITH {_VALIDATED_GRIDS_CTES},
grid_lines AS (SELECT file_name, unnest(body) AS line, unnest(range(len(body))) AS row_idx
               FROM checked WHERE status IN ('ok', 'bad_cell')),
places AS (SELECT *, unnest(range(length(line))) AS col_idx FROM grid_lines)
SELECT file_name, row_idx::INTEGER AS row_idx, col_idx::INTEGER AS col_idx, substr(line, col_idx + 1, 1) AS cell
FROM places
"""

LINE_OUTCOMES_BY_FILE = f"""
WITH {PARSED_LINES_CTES}
SELECT dataset, file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no FROM lines GROUP BY ALL
"""

TRACK_FILE_REPORT = f"""
WITH {_VALIDATED_GRIDS_CTES},
counted AS (
    SELECT file_name, height AS n_rows, width AS n_cols,
           len(string_split(text, '#')) - 1 AS n_wall, len(string_split(text, '.')) - 1 AS n_track,
           len(string_split(text, 'S')) - 1 AS n_start, len(string_split(text, 'F')) - 1 AS n_finish
    FROM checked WHERE status = 'ok')
FROM (SELECT file_name, status FROM checked) LEFT JOIN counted USING (file_name)
"""

REVISED_BIOPSIES = f"""
WITH winners AS (
    FROM biopsy_revisions WHERE change_kind = 'set'
    QUALIFY row_number() OVER (PARTITION BY sample_code, field_name ORDER BY revised_at DESC, revision_id DESC) = 1),
patches AS (
    SELECT sample_code, list(field_name) AS named, {expand_template("max(new_value) FILTER (field_name = '@') AS @", _UPDATABLE_COLUMNS)}
    FROM winners GROUP BY sample_code),
revised AS (
    SELECT row_id, b.sample_code,
           {expand_template("CASE WHEN list_contains(named, '@') THEN p.@ ELSE b.@ END AS @", _UPDATABLE_COLUMNS)}, recorded_at
    FROM biopsies b LEFT JOIN patches p USING (sample_code)
    WHERE NOT EXISTS (FROM biopsy_revisions r WHERE r.sample_code = b.sample_code AND change_kind = 'remove'))
SELECT r.*, {expand_template("(r.@ IS DISTINCT FROM b.@)::INTEGER", _UPDATABLE_COLUMNS, " + ")} AS n_changed
FROM revised r JOIN biopsies b USING (row_id)
"""

CURRENT_MACHINES = f"""
WITH {PARSED_LINES_CTES},
candidates AS (
    SELECT *, row_id AS id, false AS was_sent FROM machines
    UNION ALL BY NAME SELECT *, line_id AS id, true AS was_sent FROM ({typed_records_sql("machines", _MACHINE_TYPES)}))
SELECT {expand_template("@", _MACHINE_TYPES)}, recorded_at,
       CASE WHEN bool_and(was_sent) OVER same_key THEN 'inserted' WHEN was_sent THEN 'updated' ELSE 'kept' END
           AS outcome
FROM candidates WHERE vendor IS NOT NULL AND model_name IS NOT NULL
WINDOW same_key AS (PARTITION BY vendor, model_name)
QUALIFY row_number() OVER (same_key ORDER BY recorded_at DESC, was_sent DESC, id DESC) = 1
"""
