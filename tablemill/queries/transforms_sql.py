"""DuckDB SQL queries for feature encoding, binning, scaling and derived features."""

from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    CLEAN_SHELLFISH,
    RING_CLASS_EXPR,
    SPLIT_EXPR,
    TRAINING_FILTER,
    expand_template,
)
from tablemill.sources.tables import (
    CAR_FEATURES,
    MACHINE_FEATURES,
    BIOPSY_SCORES,
    VOTE_COLUMNS,
    WEATHER_FEATURES,
)

CAR_CODE_TEMPLATE = "list_position((SELECT levels FROM dataset_columns WHERE field_key = 'cars.@'), @) - 1 AS @"
UNPIVOTED_VOTES = expand_template(
    "SELECT '@' AS field_name, @ AS vote_value, party, recorded_at FROM ballots",
    VOTE_COLUMNS,
    " UNION ALL ",
)

_TRAINING_WINDOW = "FILTER (split = 'train') OVER ()"


def normalize_sql(source: str, columns: tuple[str, ...]) -> str:
    min_expr = f"min(@) {_TRAINING_WINDOW}"
    max_expr = f"max(@) {_TRAINING_WINDOW}"
    template = f"CASE WHEN {min_expr} = {max_expr} THEN 0 * @ ELSE (@ - {min_expr}) / ({max_expr} - {min_expr}) END AS @"
    return f"SELECT * REPLACE ({expand_template(template, columns)}) FROM {source}"


def standardize_sql(source: str, columns: tuple[str, ...]) -> str:
    mean_expr = f"avg(@) {_TRAINING_WINDOW}"
    stddev_expr = f"stddev_samp(@) {_TRAINING_WINDOW}"
    template = f"CASE WHEN {stddev_expr} > 0 THEN (@ - {mean_expr}) / {stddev_expr} ELSE 0 * @ END AS @"
    return f"SELECT * REPLACE ({expand_template(template, columns)}) FROM {source}"


CAR_CODES = (
    f"SELECT row_id, {expand_template(CAR_CODE_TEMPLATE, CAR_FEATURES)} FROM cars"
)

SEX_ONE_HOT = f"""
WITH learned AS (SELECT coalesce(list(DISTINCT sex ORDER BY sex), []) AS levels FROM shellfish
                 WHERE {TRAINING_FILTER} AND sex IS NOT NULL)
SELECT row_id, sex, [(level IS NOT DISTINCT FROM sex)::INTEGER FOR level IN levels] AS sex_hot
FROM shellfish, learned
"""

_VOCABULARY_TEMPLATE = f"""@s AS (SELECT @, row_number() OVER (ORDER BY count(*) DESC, @) - 1 AS number FROM machines
                         WHERE {TRAINING_FILTER} AND @ IS NOT NULL GROUP BY @)"""

MACHINE_NAME_INDEXES = f"""
WITH {expand_template(_VOCABULARY_TEMPLATE, ("vendor", "model_name"))}
SELECT row_id, CASE WHEN m.vendor IS NOT NULL THEN coalesce(v.number, -1) END AS vendor_index,
       CASE WHEN m.model_name IS NOT NULL THEN coalesce(n.number, -1) END AS model_index,
       v.vendor AS vendor_decoded
FROM machines m LEFT JOIN vendors v ON m.vendor = v.vendor LEFT JOIN model_names n ON m.model_name = n.model_name
"""

_LEVEL_INDEX_TEMPLATE = "list_position((SELECT levels FROM dataset_columns WHERE field_key = 'fires.@_name'), @_name) - 1 AS @_no"

CYCLIC_CALENDAR_FEATURES = f"""
SELECT row_id, sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
       sin(2 * pi() * day_no / 7) AS day_sin, cos(2 * pi() * day_no / 7) AS day_cos
FROM (SELECT row_id, {expand_template(_LEVEL_INDEX_TEMPLATE, ("month", "day"))} FROM fires)
"""

_EQUAL_WIDTH_COLUMNS = ("myct", "mmax", "chmax")
_EQUAL_WIDTH_BIN_TEMPLATE = """CASE WHEN @ IS NULL OR low_@ IS NULL THEN NULL WHEN low_@ = high_@ THEN 0
    ELSE len([i FOR i IN range(1, 10) IF i * (high_@ - low_@) < 10 * (@ - low_@)]) END::INTEGER AS @_bin"""

EQUAL_WIDTH_BINS = f"""
WITH ends AS (SELECT {expand_template("min(@)::BIGINT AS low_@, max(@)::BIGINT AS high_@", _EQUAL_WIDTH_COLUMNS)}
              FROM machines WHERE {TRAINING_FILTER})
SELECT row_id, {expand_template(_EQUAL_WIDTH_BIN_TEMPLATE, _EQUAL_WIDTH_COLUMNS)} FROM machines, ends
"""

_DECILE_COLUMNS = ("dc", "temp_c", "area")
_DECILE_BIN_TEMPLATE = """CASE WHEN @ IS NOT NULL AND len(edges_@) > 0
    THEN len([edge FOR edge IN edges_@ IF edge < @]) END::INTEGER AS @_bin"""

DECILE_BINS = f"""
WITH clean AS ({CLEAN_FIRES}),
ordered AS (SELECT {expand_template("list(@ ORDER BY @) FILTER (@ IS NOT NULL) AS @", _DECILE_COLUMNS)}
            FROM clean WHERE split = 'train'),
edges AS (
    SELECT {expand_template("list_distinct([@[(i * len(@) + 9) // 10] FOR i IN range(1, 10)]) AS edges_@", _DECILE_COLUMNS)}
    FROM ordered)
SELECT row_id, {expand_template(_DECILE_BIN_TEMPLATE, _DECILE_COLUMNS)} FROM clean, edges
"""

RING_CLASSES = f"SELECT row_id, rings, {RING_CLASS_EXPR} AS ring_class FROM shellfish"

TRANSFORMED_MEASUREMENTS = f"""
SELECT row_id, CASE WHEN whole_weight > -1 THEN ln(1 + whole_weight) END AS log_weight,
       CASE WHEN viscera_weight >= 0 THEN sqrt(viscera_weight) END AS root_viscera,
       200 * shell_length AS length_mm, rings::DOUBLE + 1.5 AS age_years,
       CASE WHEN whole_weight > -1 THEN whole_weight END AS weight_back,
       CASE WHEN viscera_weight >= 0 THEN viscera_weight END AS viscera_back, rings::DOUBLE AS rings_back
FROM ({CLEAN_SHELLFISH})
"""

NORMALIZED_MACHINES = f"""
WITH given AS (SELECT row_id, {SPLIT_EXPR} AS split, {expand_template("@::DOUBLE AS @", MACHINE_FEATURES)} FROM machines)
SELECT * EXCLUDE (split) FROM ({normalize_sql("given", MACHINE_FEATURES)})
"""

STANDARDIZED_WEATHER = f"""
WITH clean AS ({CLEAN_FIRES}) SELECT row_id, {expand_template("@", WEATHER_FEATURES)} FROM ({standardize_sql("clean", WEATHER_FEATURES)})
"""

DERIVED_MACHINE_FEATURES = """
SELECT row_id, (mmin::DOUBLE + mmax) / 2 AS mean_memory, chmax / nullif(chmin, 0) AS channel_ratio,
       1000 / nullif(myct, 0) AS clock_mhz, mmax::BIGINT * chmax AS memory_channels,
       length(model_name)::INTEGER AS name_length, isodow(recorded_at)::INTEGER AS recorded_weekday
FROM machines
"""

SCORE_VECTORS = f"""
SELECT row_id, CASE WHEN {expand_template("@ IS NOT NULL", BIOPSY_SCORES, " AND ")} THEN [{expand_template("@::DOUBLE", BIOPSY_SCORES)}] END AS features
FROM biopsies
"""

VOTES_BY_INFORMATION_GAIN = f"""
WITH counts AS (SELECT field_name, vote_value, party, count(*) AS n FROM ({UNPIVOTED_VOTES})
                WHERE {TRAINING_FILTER} AND party IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT field_name, n / sum(n) OVER (PARTITION BY field_name) AS joint,
           n / sum(n) OVER (PARTITION BY field_name, vote_value) AS given_vote,
           sum(n) OVER (PARTITION BY field_name, party) / sum(n) OVER (PARTITION BY field_name) AS prior
    FROM counts),
gains AS (
    SELECT field_name, coalesce(sum(joint * log2(given_vote / prior)), 0) AS gain
    FROM (VALUES {expand_template("('@')", VOTE_COLUMNS)}) AS votes(field_name) LEFT JOIN shares USING (field_name)
    GROUP BY field_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(gain, 10) DESC, field_name)::INTEGER AS feature_rank
           FROM gains)
SELECT *, feature_rank <= 5 AS selected FROM ranked
"""

SPARSE_MACHINE_VECTORS = f"""
WITH slots AS (
    SELECT *, {len(MACHINE_FEATURES)} - 1 + row_number() OVER (ORDER BY is_model, name) AS slot
    FROM (SELECT DISTINCT unnest([false, true]) AS is_model, unnest([vendor, model_name]) AS name
          FROM machines WHERE {TRAINING_FILTER})
    WHERE name IS NOT NULL),
spread AS (
    SELECT row_id, {expand_template("@ IS NOT NULL", MACHINE_FEATURES, " AND ")} AS is_complete,
           range({len(MACHINE_FEATURES)}) || [v.slot, m.slot] AS places,
           [{expand_template("@::DOUBLE", MACHINE_FEATURES)}, (v.slot IS NOT NULL)::DOUBLE, (m.slot IS NOT NULL)::DOUBLE] AS cells
    FROM machines LEFT JOIN slots v ON NOT v.is_model AND v.name = vendor
                  LEFT JOIN slots m ON m.is_model AND m.name = model_name),
marked AS (SELECT *, CASE WHEN is_complete THEN [cell <> 0 FOR cell IN cells] END AS is_filled FROM spread)
SELECT row_id, CASE WHEN is_complete THEN {len(MACHINE_FEATURES)} + (SELECT count(*) FROM slots) END AS n_features,
       list_where(places, is_filled) AS feature_indices, list_where(cells, is_filled) AS feature_values
FROM marked
"""
