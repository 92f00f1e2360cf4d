"""DuckDB reference queries for evaluation metrics on logged predictions."""

from tablemill.queries.shared_sql import PREDICTION_PAIRS_CTES

REQUESTED_METRICS = f"""
WITH {PREDICTION_PAIRS_CTES},
scores AS (
    SELECT run_id, count(hit) AS n_pairs, unnest(['accuracy', 'error_rate']) AS metric,
           unnest([avg(hit), avg(1 - hit)]) AS metric_value
    FROM model_runs LEFT JOIN car_pairs USING (run_id) WHERE dataset = 'cars' GROUP BY run_id
    UNION ALL
    SELECT run_id, count(error), unnest(['mse', 'rmse', 'mae']),
           unnest([avg(error * error), sqrt(avg(error * error)), avg(abs(error))])
    FROM model_runs LEFT JOIN shellfish_pairs USING (run_id) WHERE dataset = 'shellfish' GROUP BY run_id)
SELECT run_id, metric, n_pairs, metric_value
FROM (SELECT DISTINCT run_id, unnest(metric_names) AS metric FROM model_runs) LEFT JOIN scores USING (run_id, metric)
WHERE metric IS NOT NULL
"""

CAR_MODEL_COMPARISON = f"""
WITH {PREDICTION_PAIRS_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY run_id, label) AS class_size FROM car_pairs
          WHERE run_mode = 'training'),
runs AS (SELECT model_name, avg(hit) AS accuracy, max(class_size) / count(*) AS baseline FROM sized
         GROUP BY run_id, model_name)
SELECT model_name, count(*) AS n_runs, avg(accuracy) AS mean_accuracy, stddev_samp(accuracy) AS sd_accuracy,
       min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy, avg(accuracy) - avg(baseline) AS gain,
       dense_rank() OVER (ORDER BY round(avg(accuracy), 9) DESC)::INTEGER AS model_rank
FROM runs GROUP BY model_name
"""

SHELLFISH_MODEL_COMPARISON = f"""
WITH {PREDICTION_PAIRS_CTES},
runs AS (
    SELECT model_name, unnest(['mse', 'rmse']) AS metric,
           unnest([avg(error * error), sqrt(avg(error * error))]) AS score,
           unnest([var_pop(rings), stddev_pop(rings)]) AS baseline
    FROM shellfish_pairs WHERE run_mode = 'training' AND error IS NOT NULL GROUP BY run_id, model_name)
SELECT model_name, metric, count(*) AS n_runs, avg(score) AS mean, stddev_samp(score) AS sd, min(score) AS min,
       max(score) AS max, avg(baseline) - avg(score) AS gain,
       dense_rank() OVER (PARTITION BY metric ORDER BY round(avg(score), 9))::INTEGER AS model_rank
FROM runs GROUP BY model_name, metric
"""

ESTIMATE_ERRORS = """
WITH errors AS (SELECT prp, erp::DOUBLE - prp AS error FROM machines)
SELECT unnest(['rmse', 'mae', 'r2', 'relative_deviation']) AS metric,
       unnest([count(error), count(error), count(error), count(error / nullif(prp, 0))]) AS n_pairs,
       unnest([sqrt(avg(error * error)), avg(abs(error)),
               1 - avg(error * error) / nullif(var_pop(prp) FILTER (error IS NOT NULL), 0),
               avg(abs(error / nullif(prp, 0)))]) AS metric_value,
       count(prp) - count(error) AS n_unscored, 0::BIGINT AS n_unknown
FROM errors
"""

RUN_ALIGNMENT = """
WITH known AS (SELECT 'cars' AS dataset, row_id, acceptability IS NOT NULL AS labelled FROM cars
               UNION ALL SELECT 'shellfish', row_id, rings IS NOT NULL FROM shellfish),
counts AS (
    SELECT run_id, dataset, count(DISTINCT row_id) FILTER (labelled) AS n_matched,
           count(DISTINCT row_id) FILTER (NOT labelled) AS n_unlabelled,
           count(DISTINCT row_id) FILTER (labelled IS NULL) AS n_unknown,
           count(DISTINCT entry_id) - count(DISTINCT row_id) AS n_superseded
    FROM model_runs LEFT JOIN predictions USING (run_id) LEFT JOIN known USING (dataset, row_id)
    WHERE dataset IN ('cars', 'shellfish') GROUP BY ALL)
SELECT run_id, n_matched, n_unlabelled, n_unknown,
       (SELECT count(*) FROM known WHERE labelled AND dataset = counts.dataset) - n_matched AS n_unscored,
       n_superseded
FROM counts
"""

ACCURACY_BY_RUN_AND_SPLIT = f"""
WITH {PREDICTION_PAIRS_CTES}
SELECT run_id, split, count(*) AS n_pairs, sum(hit)::BIGINT AS n_correct, avg(hit) AS accuracy,
       avg(1 - hit) AS error_rate
FROM car_pairs GROUP BY ALL
"""

_CLASSES_CTE = "classes AS (SELECT run_id, label AS name FROM car_pairs UNION SELECT run_id, prediction FROM car_pairs)"

CONFUSION_MATRIX_BY_RUN = f"""
WITH {PREDICTION_PAIRS_CTES}, {_CLASSES_CTE}
SELECT a.run_id, a.name AS label, b.name AS prediction, count(hit) AS n_pairs
FROM classes a JOIN classes b USING (run_id)
LEFT JOIN car_pairs p ON p.run_id = a.run_id AND p.label = a.name AND p.prediction IS NOT DISTINCT FROM b.name
WHERE a.name IS NOT NULL GROUP BY ALL
"""

PRECISION_AND_RECALL_BY_RUN = f"""
WITH {PREDICTION_PAIRS_CTES}, {_CLASSES_CTE},
shares AS (
    SELECT run_id, name, count(*) FILTER (label = name) AS support,
           coalesce(avg(hit) FILTER (prediction = name), 0) AS p, coalesce(avg(hit) FILTER (label = name), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM classes JOIN car_pairs USING (run_id) WHERE name IS NOT NULL GROUP BY run_id, name)
SELECT run_id, 'class' AS scope, name AS class_name, support, p AS "precision", r AS recall, f1 FROM shares
UNION ALL SELECT run_id, 'macro', NULL, sum(support)::BIGINT, avg(p), avg(r), avg(f1) FROM shares GROUP BY run_id
UNION ALL SELECT run_id, 'weighted', NULL, sum(support)::BIGINT, weighted_avg(p, support),
                 weighted_avg(r, support), weighted_avg(f1, support) FROM shares GROUP BY run_id
"""

ERRORS_BY_RUN_AND_SPLIT = f"""
WITH {PREDICTION_PAIRS_CTES}
SELECT run_id, split, count(*) - count(error) AS n_skipped, count(error) AS n_used, avg(error * error) AS mse,
       sqrt(mse) AS rmse, avg(abs(error)) AS mae,
       1 - mse / nullif(var_pop(rings) FILTER (error IS NOT NULL), 0) AS r2
FROM shellfish_pairs GROUP BY run_id, split
"""

ESTIMATE_DEVIATION_BY_VENDOR = """
SELECT CASE grouping(vendor) WHEN 0 THEN 'vendor' ELSE 'all' END AS scope, vendor,
       count(*) FILTER (erp IS NULL OR prp IS NULL) AS n_missing, count(erp) FILTER (prp = 0) AS n_zero,
       count(erp) FILTER (prp <> 0) AS n_used,
       avg(abs((erp::DOUBLE - prp) / nullif(prp, 0))) AS relative_deviation
FROM machines GROUP BY ROLLUP (vendor)
"""

METRICS_BY_SPLIT_AND_OVERALL = f"""
WITH {PREDICTION_PAIRS_CTES}
SELECT run_id, coalesce(split, 'all') AS split, unnest(['accuracy', 'error_rate']) AS metric, count(hit) AS n_pairs,
       unnest([avg(hit), avg(1 - hit)]) AS metric_value
FROM car_pairs GROUP BY run_id, ROLLUP (car_pairs.split)
UNION ALL
SELECT run_id, coalesce(split, 'all'), unnest(['mse', 'rmse', 'mae']), count(error),
       unnest([avg(error * error), sqrt(avg(error * error)), avg(abs(error))])
FROM shellfish_pairs GROUP BY run_id, ROLLUP (split)
"""

OLDEST_CLASS_ROC_CURVES = f"""
WITH {PREDICTION_PAIRS_CTES},
scored AS (
    SELECT run_id, predicted_value + 0.0 AS threshold, rings >= 11 AS is_old
    FROM newest JOIN model_runs USING (run_id) JOIN shellfish USING (row_id)
    WHERE dataset = 'shellfish' AND rings IS NOT NULL AND isfinite(predicted_value)),
areas AS (
    SELECT run_id, avg((1 + sign(p.threshold - n.threshold)) / 2) AS auc
    FROM scored p JOIN scored n USING (run_id) WHERE p.is_old AND NOT n.is_old GROUP BY run_id),
curves AS (
    SELECT run_id, row_number() OVER falling AS threshold_rank, threshold,
           (sum(count(*) FILTER (is_old)) OVER falling)::BIGINT AS true_positives,
           (sum(count(*) FILTER (NOT is_old)) OVER falling)::BIGINT AS false_positives
    FROM scored GROUP BY run_id, threshold WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC))
SELECT curves.*, true_positives / nullif(max(true_positives) OVER own, 0) AS recall,
       false_positives / nullif(max(false_positives) OVER own, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision, auc
FROM curves LEFT JOIN areas USING (run_id) WINDOW own AS (PARTITION BY run_id)
"""
