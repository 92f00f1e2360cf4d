"""DuckDB SQL queries for validation scores. Nearest neighbours are found by brute-force search."""

from tablemill.queries.shared_sql import (
    CLEAN_SHELLFISH,
    COMPLETE_BIOPSIES,
    FINITE_MEASUREMENTS_FILTER,
    SCORE_DISTANCE_EXPR,
    expand_template,
)
from tablemill.queries.transforms_sql import CAR_CODE_TEMPLATE
from tablemill.sources.tables import CAR_FEATURES, SHELLFISH_MEASUREMENTS

SHELL_WEIGHT_HOLDOUT_ERRORS = f"""
WITH usable AS (FROM ({CLEAN_SHELLFISH}) WHERE rings IS NOT NULL AND shell_weight IS NOT NULL),
model AS (SELECT regr_intercept(rings, shell_weight) AS a, regr_slope(rings, shell_weight) AS b FROM usable
          WHERE split = 'train'),
errors AS (SELECT rings, a + b * shell_weight - rings AS error FROM usable, model WHERE split = 'validation'),
scores AS (SELECT count(*) AS n_pairs, avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
                  1 - mse / nullif(var_pop(rings), 0) AS r2 FROM errors)
SELECT metric, n_pairs, metric_value
FROM scores UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (mse, rmse, mae, r2))
"""

BASELINES_BY_FOLD = """
WITH classes AS (SELECT (row_id % 5 + 5) % 5 AS fold, acceptability AS label FROM cars WHERE label IS NOT NULL),
areas AS (SELECT (row_id % 5 + 5) % 5 AS fold, area FROM fires WHERE isfinite(area)),
modes AS (
    SELECT fold, (SELECT count(*) FROM classes c WHERE c.fold <> f.fold) AS n_train,
           (SELECT label FROM classes c WHERE c.fold <> f.fold GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
               AS predicted_class
    FROM range(5) AS f(fold)),
means AS (SELECT f.fold, count(area) AS n_train, avg(area) AS predicted_value
          FROM range(5) AS f(fold) LEFT JOIN areas a ON a.fold <> f.fold GROUP BY ALL),
scores AS (
    SELECT 'cars' AS dataset, fold, n_train, count(*) AS n_test, predicted_class,
           avg((label = predicted_class)::INTEGER) AS score
    FROM classes JOIN modes USING (fold) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'fires' AS dataset, fold, n_train, count(*) AS n_test, predicted_value,
           avg(pow(area - predicted_value, 2)) AS score
    FROM areas JOIN means USING (fold) GROUP BY ALL)
SELECT dataset, fold::INTEGER AS fold, n_train, n_test, predicted_class, predicted_value, score,
       avg(score) OVER (PARTITION BY dataset) AS mean_score,
       stddev_samp(score) OVER (PARTITION BY dataset) AS sd_score
FROM scores
"""

_CAR_FIELDS = (*CAR_FEATURES, "acceptability")

CAR_KNN_BY_FOLD = f"""
WITH coded AS (SELECT row_id, (row_id % 5 + 5) % 5 AS fold, {expand_template(CAR_CODE_TEMPLATE, _CAR_FIELDS)} FROM cars),
usable AS (FROM coded WHERE {expand_template("@ IS NOT NULL", _CAR_FIELDS, " AND ")}),
nearest AS (
    SELECT q.row_id, t.acceptability AS vote FROM usable q JOIN usable t ON q.fold <> t.fold
    QUALIFY row_number() OVER (
        PARTITION BY q.row_id ORDER BY {expand_template("abs(q.@ - t.@)", CAR_FEATURES, " + ")}, t.row_id) <= 5),
voted AS (SELECT row_id, vote FROM nearest GROUP BY row_id, vote
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, vote) = 1),
modes AS (SELECT f.fold, acceptability AS guess FROM range(5) AS f(fold) JOIN usable t ON t.fold <> f.fold
          GROUP BY f.fold, acceptability
          QUALIFY row_number() OVER (PARTITION BY f.fold ORDER BY count(*) DESC, acceptability) = 1)
SELECT fold::INTEGER AS fold, count(*) AS n_test, avg((acceptability = vote)::INTEGER) AS knn_accuracy,
       avg((acceptability = guess)::INTEGER) AS null_accuracy, knn_accuracy - null_accuracy AS gain
FROM usable JOIN voted USING (row_id) JOIN modes USING (fold) GROUP BY fold
"""

KERNEL_SETTINGS_RANKED = f"""
WITH usable AS (FROM ({CLEAN_SHELLFISH}) WHERE rings IS NOT NULL AND {FINITE_MEASUREMENTS_FILTER}),
grid AS (FROM (VALUES (1), (5), (15), (25)) AS counts(k), (VALUES (0), (100), (1000)) AS widths(gamma)),
pairs AS (SELECT q.row_id, q.rings, t.row_id AS other, t.rings AS vote,
                 {expand_template("pow(q.@ - t.@, 2)", SHELLFISH_MEASUREMENTS, " + ")} AS s
          FROM usable q, usable t WHERE q.split = 'validation' AND t.split = 'train'),
nearest AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY round(s, 10), other) AS place FROM pairs
            QUALIFY place <= 25),
weighted AS (SELECT *, exp(-gamma * (s - min(s) OVER (PARTITION BY k, gamma, row_id))) AS weight
             FROM nearest JOIN grid ON place <= k),
errors AS (SELECT k, gamma, sum(weight * vote) / sum(weight) - rings AS error FROM weighted
           GROUP BY k, gamma, row_id, rings),
scores AS (SELECT k, gamma, (SELECT count(*) FROM usable WHERE split = 'validation') AS n_validation,
                  avg(error * error) AS mse
           FROM grid LEFT JOIN errors USING (k, gamma) GROUP BY k, gamma)
SELECT *, row_number() OVER (ORDER BY round(mse, 8), k, gamma)::INTEGER AS setting_rank FROM scores
"""

BIOPSY_KNN_BY_TRIAL = f"""
WITH drawn AS (
    SELECT *, ('0x' || md5(trial || '|' || row_id)[:8])::BIGINT % 369 < 200 AS trains
    FROM ({COMPLETE_BIOPSIES}), range(1, 11) AS trials(trial)),
outcomes AS (
    SELECT trial, q.row_id, q.diagnosis = arg_min(t.diagnosis, ({SCORE_DISTANCE_EXPR}, t.row_id)) AS hit
    FROM drawn q JOIN drawn t USING (trial) WHERE t.trains AND NOT q.trains GROUP BY trial, q.row_id, q.diagnosis),
scores AS (
    SELECT trial::INTEGER AS trial, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           avg(hit::INTEGER) AS accuracy
    FROM range(1, 11) AS trials(trial) LEFT JOIN drawn USING (trial) LEFT JOIN outcomes USING (trial, row_id)
    GROUP BY trial)
SELECT *, avg(accuracy) OVER () AS mean_accuracy, stddev_samp(accuracy) OVER () AS sd_accuracy FROM scores
"""
