"""DuckDB reference SQL for the feature engineering queries."""

from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    CLEAN_SHELLFISH,
    RING_CLASS_EXPR,
    SPLIT_EXPR,
    TRAINING_FILTER,
    expand_template,
)
from tablemill.queries.transforms_sql import (
    CYCLIC_CALENDAR_FEATURES,
    normalize_sql,
    standardize_sql,
)
from tablemill.sources.tables import (
    CAR_FEATURES,
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    BIOPSY_SCORES,
    VOTE_COLUMNS,
    WEATHER_FEATURES,
)

_MODE_TEMPLATE = "(SELECT @ FROM coded WHERE split = 'train' AND @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
_LEVELS_TEMPLATE = f"""coalesce((SELECT levels FROM dataset_columns WHERE field_key = 'cars.@'),
                       (SELECT list(DISTINCT @ ORDER BY @) FROM cars WHERE {TRAINING_FILTER} AND @ IS NOT NULL))"""
_ORDINAL_CODE_TEMPLATE = f"list_position({_LEVELS_TEMPLATE}, @) - 1 AS @"
_FIRST_LEVEL_TEMPLATE = f"CASE WHEN len({_LEVELS_TEMPLATE}) > 0 THEN 0 END"
_VOTE_ONE_HOT_TEMPLATE = ", ".join(
    f"(@ IS NOT DISTINCT FROM '{level}')::INTEGER" for level in "yn?"
)
_IN_RANGE_TEMPLATE = """CASE WHEN NOT EXISTS (FROM dataset_columns WHERE field_key = 'fires.@'
                                     AND (@ < min_value OR @ > max_value)) THEN @ END AS @"""


def _impute_sql(source: str, statistic: str, columns: tuple[str, ...]) -> str:
    impute_template = (
        f"coalesce(@, {statistic}(@) FILTER (split = 'train') OVER ()) AS @"
    )
    return (
        f"SELECT * REPLACE ({expand_template(impute_template, columns)}) FROM {source}"
    )


PREPARED_CARS = f"""
WITH coded AS (SELECT row_id, {SPLIT_EXPR} AS split, {expand_template(_ORDINAL_CODE_TEMPLATE, (*CAR_FEATURES, "acceptability"))} FROM cars)
SELECT row_id, split, {expand_template(f"coalesce(@, {_MODE_TEMPLATE}, {_FIRST_LEVEL_TEMPLATE}) AS @", CAR_FEATURES)}, acceptability AS label,
       {expand_template("(coded.@ IS NULL)::INTEGER", CAR_FEATURES, " + ")} AS n_filled
FROM coded
"""

PREPARED_BIOPSIES = f"""
WITH valid AS (
    SELECT row_id, {SPLIT_EXPR} AS split, {expand_template("CASE WHEN @ BETWEEN 1 AND 10 THEN @::DOUBLE END AS @", BIOPSY_SCORES)},
           CASE diagnosis WHEN 4 THEN 1 WHEN 2 THEN 0 END AS malignant
    FROM biopsies),
filled AS ({_impute_sql("valid", "median", BIOPSY_SCORES)})
{normalize_sql("filled", BIOPSY_SCORES)}
"""

PREPARED_BALLOTS = f"""
SELECT party, recorded_at, {SPLIT_EXPR} AS split, [{expand_template(_VOTE_ONE_HOT_TEMPLATE, VOTE_COLUMNS)}] AS features,
       (16 - list_sum(features))::INTEGER AS n_invalid
FROM ballots
"""

PREPARED_SHELLFISH = f"""
WITH labelled AS (FROM ({CLEAN_SHELLFISH}) WHERE split <> 'train' OR rings IS NOT NULL),
filled AS ({_impute_sql("labelled", "avg", SHELLFISH_MEASUREMENTS)}),
spread AS (SELECT {expand_template("avg(@) AS mean_@, stddev_samp(@) AS sd_@", SHELLFISH_MEASUREMENTS)} FROM filled
           WHERE split = 'train'),
inliers AS (
    SELECT row_id, split, {expand_template("coalesce(@, 0) AS @", SHELLFISH_MEASUREMENTS)},
           {expand_template("(sex IS NOT DISTINCT FROM upper('@'))::INTEGER AS sex_@", "fim")}, {RING_CLASS_EXPR} AS ring_class
    FROM filled, spread
    WHERE split <> 'train'
       OR NOT coalesce({expand_template("sd_@ > 0 AND abs(@ - mean_@) > 3 * sd_@", SHELLFISH_MEASUREMENTS, " OR ")}, false))
{standardize_sql("inliers", SHELLFISH_MEASUREMENTS)}
"""

_VALIDATED_MACHINES = f"""
    SELECT row_id, {SPLIT_EXPR} AS split, {expand_template("CASE WHEN @ >= 0 THEN @::DOUBLE END AS @", MACHINE_FEATURES)}, prp
    FROM machines"""

PREPARED_MACHINES = f"""
WITH valid AS ({_VALIDATED_MACHINES}),
filled AS ({_impute_sql("valid", "median", MACHINE_FEATURES)}),
bounds AS (SELECT {expand_template("quantile_cont(@, [0.01, 0.99]) AS ends_@", MACHINE_FEATURES)} FROM filled
           WHERE split = 'train'),
logged AS (
    SELECT filled.* REPLACE (
        {expand_template("ln(1 + least(greatest(coalesce(@, 0), ends_@[1]), ends_@[2])) AS @", MACHINE_FEATURES)})
    FROM filled, bounds)
{standardize_sql("logged", MACHINE_FEATURES)}
"""

PREPARED_FIRES = f"""
WITH valid AS (
    SELECT row_id, split, month_sin, month_cos, day_sin, day_cos, {expand_template(_IN_RANGE_TEMPLATE, WEATHER_FEATURES)},
           CASE WHEN area >= 0 THEN ln(1 + area) END AS log_area
    FROM ({CLEAN_FIRES}) JOIN ({CYCLIC_CALENDAR_FEATURES}) USING (row_id)),
filled AS ({_impute_sql("valid", "avg", WEATHER_FEATURES)})
{normalize_sql("filled", WEATHER_FEATURES)}
"""

MACHINES_BY_SPLIT = f"""
WITH valid AS ({_VALIDATED_MACHINES}),
filled AS ({_impute_sql("valid", "median", MACHINE_FEATURES)})
SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", MACHINE_FEATURES)}) FROM filled
"""

FIRES_AFTER_TWO_LOADS = f"""
WITH clean AS (SELECT row_id, split, temp_c, wind,
                      CASE WHEN recorded_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS load_no
               FROM ({CLEAN_FIRES}))
{_impute_sql("clean", "avg", ("temp_c", "wind"))}
"""

_UNPIVOT_CATEGORICAL_TEMPLATE = "SELECT row_id, label, fits, '@' AS name, coalesce(@, 'missing') AS cell FROM classed"
_UNPIVOT_NUMERIC_TEMPLATE = (
    "SELECT row_id, label, fits, '@' AS name, @ AS cell FROM classed"
)

SELECTED_FIRE_FEATURES = f"""
WITH classed AS (
    SELECT *, CASE WHEN area >= 0 THEN {expand_template("(area > @)::INTEGER", (0, 1, 10, 100), " + ")} END AS label,
           split = 'train' AND label IS NOT NULL AS fits
    FROM ({CLEAN_FIRES})),
names AS ({expand_template(_UNPIVOT_CATEGORICAL_TEMPLATE, ("month_name", "day_name"), " UNION ALL ")}),
readings AS ({expand_template(_UNPIVOT_NUMERIC_TEMPLATE, WEATHER_FEATURES, " UNION ALL ")}),
indexes AS (SELECT name, cell, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, cell) - 1 AS code
            FROM names WHERE fits GROUP BY name, cell),
sorted AS (SELECT name, list(cell ORDER BY cell) AS cells FROM readings WHERE fits AND cell IS NOT NULL GROUP BY name),
deciles AS (SELECT name, list_distinct([cells[(i * len(cells) + 9) // 10] FOR i IN range(1, 10)]) AS edges FROM sorted),
coded AS (
    SELECT row_id, label, fits, name, coalesce(code, -1) AS code FROM names LEFT JOIN indexes USING (name, cell)
    UNION ALL
    SELECT row_id, label, fits, name, IF(cell IS NULL, -1, coalesce(len([e FOR e IN edges IF e < cell]), 0))
    FROM readings LEFT JOIN deciles USING (name)),
counts AS (
    SELECT name, count(*)::DOUBLE AS n, sum(n) OVER (PARTITION BY name, code) AS of_code,
           sum(n) OVER (PARTITION BY name, label) AS of_label, sum(n) OVER (PARTITION BY name) AS total
    FROM coded WHERE fits GROUP BY name, code, label),
best AS (SELECT name, round(sum(n / total * log2(n * total / of_code / of_label)), 10) AS gain
         FROM counts GROUP BY name ORDER BY gain DESC, name LIMIT 5)
SELECT row_id, split, classed.label, list(name ORDER BY gain DESC, name) AS selected,
       list(code::INTEGER ORDER BY gain DESC, name) AS features
FROM coded JOIN best USING (name) JOIN classed USING (row_id) GROUP BY ALL
"""
