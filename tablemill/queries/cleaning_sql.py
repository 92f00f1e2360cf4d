"""DuckDB reference queries for missing values, outliers and domain violations."""

from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    TRAINING_FILTER,
    WEATHER_AND_AREA,
    expand_template,
)
from tablemill.sources.tables import MACHINE_FEATURES, WEATHER_FEATURES

_FIRE_FIELDS = ("grid_x", "grid_y", "month_name", "day_name", *WEATHER_AND_AREA)

FIRES_WITH_MIN_NON_NULLS = f"""
SELECT row_id, {expand_template("(@ IS NOT NULL)::INTEGER", _FIRE_FIELDS, " + ")} AS n_present, n_present = 13 AS complete
FROM ({CLEAN_FIRES}) WHERE n_present >= 11
"""

_READING_COLUMNS = ("temp_c", "rh", "wind")

READINGS_IMPUTED_BY_MONTH = f"""
WITH clean AS ({CLEAN_FIRES}),
monthly AS (SELECT month_name, {expand_template("avg(@) AS @", _READING_COLUMNS)} FROM clean WHERE split = 'train' GROUP BY ALL),
overall AS (SELECT {expand_template("avg(@) AS @", _READING_COLUMNS)} FROM clean WHERE split = 'train')
SELECT row_id, {expand_template("coalesce(c.@, m.@, o.@) AS @", _READING_COLUMNS)},
       {expand_template("(c.@ IS NULL AND o.@ IS NOT NULL)::INTEGER", _READING_COLUMNS, " + ")} AS n_filled
FROM clean c LEFT JOIN monthly m USING (month_name), overall o
"""

WEATHER_IMPUTED_WITH_MEDIANS = f"""
WITH clean AS ({CLEAN_FIRES}),
medians AS (SELECT {expand_template("median(@) AS @", WEATHER_FEATURES)} FROM clean WHERE split = 'train')
SELECT row_id, {expand_template("coalesce(c.@, m.@) AS @", WEATHER_FEATURES)} FROM clean c, medians m
"""

_MODE_COLUMNS = ("vendor", "cach", "chmin")
_MODE_TEMPLATE = f"(SELECT @ FROM machines WHERE {TRAINING_FILTER} AND @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"

MACHINES_IMPUTED_WITH_MODES = f"""
WITH modes AS (SELECT {expand_template(_MODE_TEMPLATE + " AS mode_@", _MODE_COLUMNS)})
SELECT row_id, {expand_template("coalesce(@, mode_@) AS @", _MODE_COLUMNS)},
       {expand_template("(m.@ IS NULL AND mode_@ IS NOT NULL)::INTEGER", _MODE_COLUMNS, " + ")} AS n_filled
FROM machines m, modes
"""

FIRES_IMPUTED_WITH_CONSTANTS = f"""
SELECT row_id, coalesce(month_name, 'missing') AS month_name, coalesce(wind, 0) AS wind,
       coalesce(rain, 0) AS rain, {expand_template("(c.@ IS NULL)::INTEGER AS @_missing", ("month_name", "wind", "rain"))}
FROM ({CLEAN_FIRES}) c
"""

_UNPIVOT_TEMPLATE = (
    "SELECT row_id, split, '@' AS field_name, @ AS field_value FROM clean"
)

FIRE_ZSCORE_OUTLIERS = f"""
WITH clean AS ({CLEAN_FIRES}),
cells AS ({expand_template(_UNPIVOT_TEMPLATE, WEATHER_AND_AREA, " UNION ALL ")}),
spread AS (SELECT field_name, avg(field_value) AS mean, stddev_samp(field_value) AS sd FROM cells
           WHERE split = 'train' GROUP BY ALL)
SELECT row_id, field_name, field_value, (field_value - mean) / sd AS z_score
FROM cells JOIN spread USING (field_name) WHERE sd > 0 AND abs(field_value - mean) > 3 * sd
"""

_IQR_OUTLIER_TEMPLATE = """CASE WHEN @ < q_@[1] - 1.5 * (q_@[2] - q_@[1]) OR @ > q_@[2] + 1.5 * (q_@[2] - q_@[1])
                  THEN ['@'] ELSE [] END"""

MACHINE_IQR_OUTLIERS = f"""
WITH quartiles AS (SELECT {expand_template("quantile_cont(@::DOUBLE, [0.25, 0.75]) AS q_@", MACHINE_FEATURES)}
                   FROM machines WHERE {TRAINING_FILTER}),
flagged AS (SELECT *, {expand_template(_IQR_OUTLIER_TEMPLATE, MACHINE_FEATURES, " || ")} AS names FROM machines, quartiles)
SELECT row_id, len(names)::INTEGER AS n_outliers, coalesce(array_to_string(names, ','), '') AS outlier_fields,
       NOT ({TRAINING_FILTER} AND len(names) > 0) AS kept
FROM flagged
"""

_CLIP_COLUMNS = ("dmc", "isi", "temp_c", "area")

CLIPPED_FIRES = f"""
WITH clean AS ({CLEAN_FIRES}),
bounds AS (SELECT {expand_template("quantile_cont(@, [0.01, 0.99]) AS q_@", _CLIP_COLUMNS)} FROM clean WHERE split = 'train')
SELECT row_id, {expand_template("CASE WHEN @ < q_@[1] THEN q_@[1] WHEN @ > q_@[2] THEN q_@[2] ELSE @ END AS @", _CLIP_COLUMNS)}
FROM clean, bounds
"""

_UNPIVOT_TEXT_TEMPLATE = """SELECT '@' AS dataset, * FROM (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, recorded_at))::VARCHAR FROM @)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field_name VALUE cell)"""

DOMAIN_VIOLATIONS = f"""
WITH cells AS ({expand_template(_UNPIVOT_TEXT_TEMPLATE, ("cars", "biopsies", "shellfish", "machines", "fires"), " UNION ALL ")}),
typed AS (SELECT *, CASE WHEN field_type <> 'string' THEN try_cast(cell AS DOUBLE) END AS number
          FROM cells JOIN dataset_columns USING (dataset, field_name))
SELECT dataset, row_id, field_name,
       CASE WHEN NOT isfinite(number) THEN 'not_finite' WHEN number < min_value THEN 'below_min'
            WHEN number > max_value THEN 'above_max' WHEN NOT list_contains(levels, cell) THEN 'unknown_level'
       END AS rule,
       CASE WHEN field_type = 'string' THEN cell END AS text_value,
       CASE WHEN isfinite(number) THEN number END AS number_value
FROM typed WHERE rule IS NOT NULL
"""
