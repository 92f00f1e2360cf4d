"""DuckDB reference SQL for the baseline model predictions."""

from tablemill.queries.shared_sql import TRAINING_FILTER

MAJORITY_CLASS_CAR_PREDICTIONS = f"""
SELECT row_id, acceptability,
       (SELECT acceptability FROM cars WHERE {TRAINING_FILTER} AND acceptability IS NOT NULL
        GROUP BY acceptability ORDER BY count(*) DESC, acceptability LIMIT 1) AS prediction
FROM cars
"""

MEAN_RINGS_PREDICTIONS = f"""
SELECT row_id, rings, (SELECT avg(rings) FROM shellfish WHERE {TRAINING_FILTER}) AS prediction FROM shellfish
"""
