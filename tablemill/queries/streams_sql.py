"""DuckDB SQL for the output of the streaming jobs once all input has been processed."""

from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    COMPLETE_BIOPSIES,
    PARSED_LINES_CTES,
    SCORE_DISTANCE_EXPR,
    WEATHER_AND_AREA,
    expand_template,
    typed_records_sql,
)
from tablemill.sources.tables import BIOPSY_SCORES

LINES_BY_MONTH = f"""
WITH {PARSED_LINES_CTES},
records AS (SELECT line_id, count(cell) FILTER (field_role = 'label') > 0 AS labelled,
                   count(*) - count(cell) AS n_nulls FROM cells GROUP BY line_id)
SELECT dataset, date_trunc('month', recorded_at)::DATE AS month, count(*) AS n_lines,
       count(labelled) AS n_records, count(*) FILTER (labelled) AS n_labelled,
       coalesce(sum(n_nulls), 0)::BIGINT AS n_null_cells
FROM lines LEFT JOIN records USING (line_id) GROUP BY ALL
"""

NEAREST_NEIGHBOUR_DIAGNOSES = f"""
WITH {PARSED_LINES_CTES},
known AS ({COMPLETE_BIOPSIES}),
medians AS (SELECT {expand_template("median(@::DOUBLE) AS @", BIOPSY_SCORES)} FROM known),
arrived AS ({typed_records_sql("biopsies", {"sample_code": "BIGINT", **dict.fromkeys(BIOPSY_SCORES, "INTEGER")})}),
filled AS (SELECT line_id, sample_code, {expand_template("coalesce(a.@, m.@) AS @", BIOPSY_SCORES)} FROM arrived a, medians m)
SELECT line_id, q.sample_code, t.row_id AS neighbour_id, t.diagnosis AS prediction FROM filled q, known t
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY {SCORE_DISTANCE_EXPR}, t.row_id) = 1
"""

DAILY_ACCURACY = """
SELECT run_id, scored_at::DATE AS day, count(*) AS n_entries, count(acceptability) AS n_labelled,
       count(*) FILTER (acceptability = predicted_class) AS n_correct,
       n_correct / nullif(n_labelled, 0) AS accuracy
FROM (SELECT DISTINCT * FROM predictions) JOIN model_runs USING (run_id) LEFT JOIN cars USING (row_id)
WHERE dataset = 'cars' GROUP BY run_id, day
"""

_SUMMARY = """SELECT '@' AS field_name, count(@) AS n_values, count(*) - count(@) AS n_missing,
    min(@) AS min_value, max(@) AS max_value, avg(@) AS mean, stddev_samp(@) AS sd FROM clean"""

FIRE_STATISTICS = f"WITH clean AS ({CLEAN_FIRES}) {expand_template(_SUMMARY, WEATHER_AND_AREA, ' UNION ALL ')}"

BIOPSIES_BY_MONTH = f"""
WITH months AS (
    SELECT date_trunc('month', recorded_at)::DATE AS month, count(*) AS n_rows,
           count(*) FILTER (diagnosis = 2) AS n_benign, count(*) FILTER (diagnosis = 4) AS n_malignant,
           count(*) FILTER ({expand_template("@ IS NULL", BIOPSY_SCORES, " OR ")}) AS n_incomplete
    FROM biopsies GROUP BY ALL)
SELECT *, sum(n_rows) OVER so_far::BIGINT AS total_rows,
       CASE WHEN sum(n_malignant) OVER so_far > sum(n_benign) OVER so_far THEN 4
            WHEN sum(n_benign) OVER so_far > 0 THEN 2 END AS majority_diagnosis
FROM months WINDOW so_far AS (ORDER BY month)
"""
