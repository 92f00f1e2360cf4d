"""DuckDB reference SQL for the export queries."""

from tablemill.queries.profiles_sql import CLASS_DISTRIBUTION
from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    CLEAN_SHELLFISH,
    WEATHER_AND_AREA,
    expand_template,
)
from tablemill.sources.tables import SHELLFISH_MEASUREMENTS, WEATHER_FEATURES

_MEASUREMENT_STATE_TEMPLATE = """
SELECT 'impute', '@', 'median', median(@) FROM train
UNION ALL SELECT 'standardize', '@', 'mean', avg(@) FROM filled
UNION ALL SELECT 'standardize', '@', 'sd', stddev_samp(@) FROM filled"""

SHELLFISH_MODEL_STATE = f"""
WITH train AS (FROM ({CLEAN_SHELLFISH}) WHERE split = 'train'),
filled AS (SELECT {expand_template("coalesce(@, median(@) OVER ()) AS @", SHELLFISH_MEASUREMENTS)} FROM train)
SELECT 'model' AS component, 'rings' AS field_name, 'mean' AS item, avg(rings) AS state_value FROM train
UNION ALL SELECT 'encode', 'sex', sex, row_number() OVER (ORDER BY sex) - 1 FROM train
          WHERE sex IS NOT NULL GROUP BY sex
UNION ALL {expand_template(_MEASUREMENT_STATE_TEMPLATE, SHELLFISH_MEASUREMENTS, " UNION ALL ")}
"""

ARCHIVED_RUNS = """
WITH marked AS (
    SELECT DISTINCT p.*, CASE WHEN run_mode = 'inference' THEN 2 ELSE 1 END AS export_no
    FROM predictions p LEFT JOIN model_runs USING (run_id)),
saved AS (FROM marked QUALIFY export_no = 1 OR entry_id = max(entry_id) OVER (PARTITION BY run_id, row_id))
SELECT run_id, export_no, count(*) AS n_entries, count(DISTINCT row_id) AS n_row_ids,
       count(*) FILTER (predicted_class IS NULL AND predicted_value IS NULL) AS n_empty,
       max(scored_at) AS last_scored_at
FROM saved GROUP BY ALL
"""

FIRE_CLEANING_LOG = f"""
WITH after_1 AS ({CLEAN_FIRES}),
after_2 AS (FROM after_1 WHERE split <> 'train' OR area IS NOT NULL),
after_3 AS (SELECT * REPLACE ({expand_template("coalesce(@, avg(@) FILTER (split = 'train') OVER ()) AS @", WEATHER_FEATURES)})
            FROM after_2),
after_4 AS (FROM after_3 WHERE split <> 'train' OR area >= 0),
left_over AS ({expand_template("SELECT @ AS step, * FROM after_@", range(1, 5), " UNION ALL ")})
SELECT step, split, stage, count(row_id) AS n_rows,
       {expand_template("count(row_id) - count(@)", WEATHER_AND_AREA, " + ")} AS n_null_cells
FROM (VALUES (1, 'load'), (2, 'drop_unlabelled'), (3, 'impute'), (4, 'drop_outliers')) AS stages(step, stage)
CROSS JOIN (VALUES ('train'), ('validation'), ('test')) AS splits(split)
LEFT JOIN left_over USING (step, split) GROUP BY ALL
"""

EXPORTED_CLASS_DISTRIBUTION = (
    f"FROM (VALUES ('csv'), ('json')) AS formats(file_format), ({CLASS_DISTRIBUTION})"
)
