"""DuckDB SQL for the results of end-to-end runs."""

from tablemill.queries.shared_sql import (
    CLEAN_FIRES,
    PARSED_LINES_CTES,
    SCORE_DISTANCE_EXPR,
    SPLIT_EXPR,
    TRAINING_FILTER,
    expand_template,
)
from tablemill.sources.tables import MACHINE_FEATURES, BIOPSY_SCORES

CAR_BASELINE_ACCURACY = f"""
WITH {PARSED_LINES_CTES},
labels AS (SELECT {SPLIT_EXPR} AS split, cell AS label FROM cells WHERE dataset = 'cars' AND field_role = 'label'),
model AS (SELECT label AS prediction FROM labels WHERE split = 'train' AND label IS NOT NULL
          GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT split, prediction, count(*) AS n_rows, count(label) AS n_labelled,
       count(*) FILTER (label = prediction) AS n_correct, n_correct / nullif(n_labelled, 0) AS accuracy
FROM labels, model GROUP BY split, prediction
"""

BASELINES_BY_DATASET = f"""
WITH {PARSED_LINES_CTES},
labels AS (
    SELECT dataset, task, {SPLIT_EXPR} AS split,
           CASE WHEN field_type <> 'string' THEN try_cast(cell AS DOUBLE) END AS number,
           CASE WHEN field_type LIKE '%int' THEN try_cast(cell AS BIGINT)::VARCHAR ELSE cell END AS label
    FROM cells WHERE field_role = 'label' AND cell IS NOT NULL),
classes AS (
    SELECT dataset, label AS predicted_class FROM labels WHERE split = 'train' AND task = 'classification'
    GROUP BY dataset, label, number
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, number, label) = 1),
means AS (SELECT dataset, avg(number) AS predicted_value FROM labels
          WHERE split = 'train' AND task = 'regression' GROUP BY dataset)
SELECT dataset, split, count(*) AS n_labelled, predicted_class,
       avg((label = predicted_class)::INTEGER) AS accuracy, predicted_value,
       avg(pow(number - predicted_value, 2)) AS mse
FROM labels LEFT JOIN classes USING (dataset) LEFT JOIN means USING (dataset) GROUP BY ALL
"""

KNN_HOLDOUT_TUNING = f"""
WITH diagnosed AS (SELECT *, {SPLIT_EXPR} AS split FROM biopsies WHERE diagnosis IN (2, 4)),
medians AS (SELECT {expand_template("median(@::DOUBLE) AS @", BIOPSY_SCORES)} FROM diagnosed WHERE split = 'train'),
filled AS (SELECT row_id, split, diagnosis, {expand_template("coalesce(d.@, m.@, 0) AS @", BIOPSY_SCORES)}
           FROM diagnosed d, medians m),
nearest AS (
    SELECT q.row_id, q.split, q.diagnosis, t.diagnosis AS vote,
           row_number() OVER (PARTITION BY q.row_id ORDER BY {SCORE_DISTANCE_EXPR}, t.row_id) AS place
    FROM filled q, filled t WHERE q.split <> 'train' AND t.split = 'train'),
voted AS (
    SELECT k, split, (diagnosis = CASE WHEN avg(vote) > 3 THEN 4 ELSE 2 END)::INTEGER AS hit
    FROM nearest JOIN (VALUES (1), (3), (5), (7)) AS grid(k) ON place <= k GROUP BY k, split, row_id, diagnosis),
scores AS (
    SELECT k, count(*) FILTER (split = 'validation') AS n_validation,
           avg(hit) FILTER (split = 'validation') AS validation_accuracy,
           avg(hit) FILTER (split = 'test') AS on_test
    FROM voted GROUP BY k),
ranked AS (SELECT *, row_number() OVER (ORDER BY validation_accuracy DESC, k) = 1 AS chosen FROM scores)
SELECT k, n_validation, validation_accuracy, chosen, CASE WHEN chosen THEN on_test END AS test_accuracy
FROM ranked
"""

RESUMED_RUN_LOG = f"""
WITH clean AS ({CLEAN_FIRES}),
model AS (SELECT count(area) AS n, avg(area) AS mean FROM clean WHERE split = 'train')
SELECT 'prepare' AS stage, 1 AS attempt, count(*) AS n_rows, NULL::DOUBLE AS result FROM clean
UNION ALL SELECT 'train', 1, n, mean FROM model
UNION ALL SELECT 'predict', 2, count(*), NULL FROM clean
UNION ALL SELECT 'evaluate', 2, count(area - mean), avg(pow(area - mean, 2)) FROM clean, model WHERE split = 'test'
"""

# Round 5 is the final fit on all training rows; the others each hold out a fold.
KNN_CROSS_VALIDATED_TUNING = f"""
WITH dealt AS (SELECT *, CASE WHEN {TRAINING_FILTER} THEN (row_id % 5 + 5) % 5 ELSE 5 END AS fold
               FROM machines WHERE prp IS NOT NULL),
rounds AS (SELECT *, fold = round AS tested FROM dealt, range(6) AS rounds(round) WHERE fold < 5 OR round = 5),
filled AS (
    SELECT round, tested, row_id, prp,
           {expand_template("coalesce(@, median(@::DOUBLE) FILTER (NOT tested) OVER own, 0) AS @", MACHINE_FEATURES)}
    FROM rounds WINDOW own AS (PARTITION BY round)),
nearest AS (
    SELECT round, q.prp,
           min_by(t.prp::DOUBLE, ({expand_template("abs(q.@ - t.@)", MACHINE_FEATURES, " + ")}, t.row_id), 25) AS near
    FROM filled q JOIN filled t USING (round) WHERE q.tested AND NOT t.tested GROUP BY round, q.row_id, q.prp),
errors AS (SELECT k, round, avg(pow(list_avg(near[:k]) - prp, 2)) AS mse
           FROM nearest, (VALUES (1), (5), (15), (25)) AS grid(k) GROUP BY k, round)
SELECT k, avg(mse) FILTER (round < 5) AS mean_mse, stddev_samp(mse) FILTER (round < 5) AS sd_mse,
       row_number() OVER (ORDER BY mean_mse, k) = 1 AS chosen,
       CASE WHEN chosen THEN max(mse) FILTER (round = 5) END AS test_mse
FROM errors GROUP BY k
"""
