"""DuckDB reference SQL for the nearest-neighbour queries, using brute-force pairwise distances."""

from tablemill.queries.shared_sql import (
    COMPLETE_BIOPSIES,
    FINITE_MEASUREMENTS_FILTER,
    RING_CLASS_EXPR,
    SCORE_DISTANCE_EXPR,
    TRAINING_FILTER,
    expand_template,
)
from tablemill.sources.tables import (
    MACHINE_FEATURES,
    SHELLFISH_MEASUREMENTS,
    VOTE_COLUMNS,
)

NEAREST_SHELLFISH = f"""
WITH measured AS (FROM shellfish WHERE {FINITE_MEASUREMENTS_FILTER}),
pairs AS (SELECT q.row_id, t.row_id AS neighbour_id, {expand_template("pow(q.@ - t.@, 2)", SHELLFISH_MEASUREMENTS, " + ")} AS s
          FROM measured q, measured t WHERE t.{TRAINING_FILTER} AND NOT q.{TRAINING_FILTER})
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY round(s, 10), neighbour_id)::INTEGER AS neighbour_rank,
       neighbour_id, sqrt(s) AS distance
FROM pairs QUALIFY neighbour_rank <= 5
"""

_SCALED_DISTANCE = expand_template(
    "CASE WHEN sd.@ > 0 THEN pow((q.@ - t.@) / sd.@, 2) ELSE 0 END",
    SHELLFISH_MEASUREMENTS,
    " + ",
)

KNN_RING_CLASS_PREDICTIONS = f"""
WITH classed AS (SELECT *, {RING_CLASS_EXPR} AS ring_class FROM shellfish),
train AS (FROM classed WHERE {TRAINING_FILTER} AND rings IS NOT NULL AND {FINITE_MEASUREMENTS_FILTER}),
sd AS (SELECT {expand_template("stddev_samp(@) AS @", SHELLFISH_MEASUREMENTS)} FROM train),
nearest AS (
    SELECT q.row_id, t.ring_class AS prediction FROM (FROM classed WHERE NOT {TRAINING_FILTER} AND {FINITE_MEASUREMENTS_FILTER}) q, train t, sd
    QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY round({_SCALED_DISTANCE}, 9), t.row_id) <= 5),
voted AS (SELECT row_id, prediction, count(*)::INTEGER AS n_votes FROM nearest GROUP BY row_id, prediction
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, prediction) = 1)
SELECT row_id, ring_class, prediction, n_votes FROM classed LEFT JOIN voted USING (row_id) WHERE NOT {TRAINING_FILTER}
"""

KNN_PARTY_PREDICTIONS = f"""
WITH patterns AS MATERIALIZED (
    SELECT *, row_number() OVER () AS pattern
    FROM (SELECT {expand_template("@", VOTE_COLUMNS)}, count(*) AS n_rows FROM ballots WHERE NOT {TRAINING_FILTER} GROUP BY ALL)),
rings AS (
    SELECT pattern, party, {expand_template("(q.@ IS DISTINCT FROM t.@)::INTEGER", VOTE_COLUMNS, " + ")} AS distance, count(*) AS n
    FROM patterns q, ballots t WHERE t.{TRAINING_FILTER} AND party IS NOT NULL GROUP BY ALL),
voters AS (
    FROM rings QUALIFY coalesce(sum(n) OVER (
        PARTITION BY pattern ORDER BY distance RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 5),
tallies AS (SELECT pattern, party, sum(n) AS n, max(distance) AS farthest FROM voters GROUP BY ALL),
verdicts AS (SELECT pattern, max(farthest) AS radius, sum(n)::BIGINT AS n_voters,
                    first(party ORDER BY n DESC, party) AS prediction
             FROM tallies GROUP BY pattern)
SELECT {expand_template("@", VOTE_COLUMNS)}, n_rows, radius, coalesce(n_voters, 0) AS n_voters, prediction
FROM patterns LEFT JOIN verdicts USING (pattern)
"""

KNN_PERFORMANCE_PREDICTIONS = f"""
WITH complete AS (FROM machines WHERE {expand_template("@ IS NOT NULL", MACHINE_FEATURES, " AND ")}),
nearest AS (
    SELECT q.row_id, t.prp, {expand_template("abs(q.@::BIGINT - t.@)", MACHINE_FEATURES, " + ")} AS distance
    FROM complete q, complete t WHERE t.{TRAINING_FILTER} AND t.prp IS NOT NULL AND NOT q.{TRAINING_FILTER}
    QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY distance, t.row_id) <= 5)
SELECT row_id, avg(nearest.prp) AS prediction, max(distance) AS radius
FROM machines LEFT JOIN nearest USING (row_id) WHERE NOT {TRAINING_FILTER} GROUP BY row_id
"""

_TYPICALITY_CTES = f"""
    similarities AS (
        SELECT q.row_id, q.diagnosis, q.diagnosis = t.diagnosis AS alike, 1 / (1 + sqrt({SCORE_DISTANCE_EXPR})) AS s
        FROM known q LEFT JOIN known t ON q.row_id <> t.row_id),
    scored AS (SELECT row_id, diagnosis, avg(s) FILTER (alike) / avg(s) FILTER (NOT alike) AS typicality
               FROM similarities GROUP BY ALL),
    marked AS (
        SELECT *, typicality IS NOT NULL AND row_number() OVER (
            PARTITION BY diagnosis ORDER BY round(typicality, 9) DESC NULLS LAST, row_id) <= 12 AS kept
        FROM scored)"""

BIOPSY_TYPICALITY = (
    f"WITH known AS ({COMPLETE_BIOPSIES}), {_TYPICALITY_CTES} FROM marked"
)

MOST_TYPICAL_SHELLFISH = f"""
WITH known AS (SELECT *, {RING_CLASS_EXPR} AS ring_class FROM shellfish WHERE {FINITE_MEASUREMENTS_FILTER} AND rings IS NOT NULL),
similarities AS (
    SELECT q.row_id, q.ring_class, q.ring_class = t.ring_class AS alike,
           1 / (1 + sqrt({expand_template("pow(q.@ - t.@, 2)", SHELLFISH_MEASUREMENTS, " + ")})) AS s
    FROM known q JOIN known t ON q.row_id <> t.row_id)
FROM (SELECT row_id, ring_class, avg(s) FILTER (alike) / avg(s) FILTER (NOT alike) AS typicality
      FROM similarities GROUP BY ALL)
WHERE typicality IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ring_class ORDER BY round(typicality, 9) DESC, row_id) <= 12
"""

ACCURACY_BY_STORE = f"""
WITH known AS (FROM ({COMPLETE_BIOPSIES}) WHERE {TRAINING_FILTER}),
tested AS (FROM ({COMPLETE_BIOPSIES}) WHERE NOT {TRAINING_FILTER}), {_TYPICALITY_CTES},
stores AS (SELECT 'all' AS store, * FROM known
           UNION ALL SELECT 'typical', * FROM known WHERE row_id IN (SELECT row_id FROM marked WHERE kept)),
outcomes AS (SELECT store, q.diagnosis = arg_min(t.diagnosis, ({SCORE_DISTANCE_EXPR}, t.row_id)) AS hit
           FROM tested q, stores t GROUP BY store, q.row_id, q.diagnosis)
SELECT name AS store, (SELECT count(*) FROM stores WHERE store = name) AS n_stored, n_test,
       count(*) FILTER (hit) AS n_correct, n_correct / nullif(n_test, 0) AS accuracy
FROM (VALUES ('typical'), ('all')) AS names(name) LEFT JOIN outcomes ON store = name,
     (SELECT count(*) AS n_test FROM tested)
GROUP BY name, n_test
"""
