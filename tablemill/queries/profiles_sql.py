"""DuckDB SQL for the exact dataset profiling queries."""

from tablemill.queries.shared_sql import expand_template
from tablemill.queries.transforms_sql import UNPIVOTED_VOTES

_DATASETS = ("cars", "biopsies", "ballots", "shellfish", "machines", "fires")
_UNPIVOT_TEXT_TEMPLATE = """SELECT '@' AS dataset, * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM @)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_no))))"""
_CELLS_CTES = f"""
    texts AS ({expand_template(_UNPIVOT_TEXT_TEMPLATE, _DATASETS, " UNION ALL ")}),
    cells AS MATERIALIZED (
        SELECT dataset, field_name, field_role, field_kind, row_no,
               CASE WHEN field_type = 'string' THEN cell END AS text,
               CASE WHEN field_type <> 'string' AND isfinite(try_cast(cell AS DOUBLE))
                    THEN try_cast(cell AS DOUBLE) END AS number
        FROM dataset_columns LEFT JOIN texts USING (dataset, field_name))"""

COLUMN_COUNTS = f"""
WITH {_CELLS_CTES}
SELECT dataset, field_name, count(row_no) AS n_rows, n_rows - count(text) - count(number) AS n_missing,
       count(DISTINCT text) + count(DISTINCT number) AS n_distinct
FROM cells GROUP BY dataset, field_name
"""

NUMERIC_SUMMARIES = f"""
WITH {_CELLS_CTES},
labels AS (SELECT dataset, row_no, number AS label FROM cells WHERE field_role = 'label')
SELECT dataset, field_name, count(number) AS n_values, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean, stddev_samp(number) AS sd, nullif(corr(number, label), 'NaN'::DOUBLE) AS correlation
FROM cells LEFT JOIN labels USING (dataset, row_no)
WHERE field_kind = 'numeric' AND dataset IN ('shellfish', 'machines', 'fires') GROUP BY ALL
"""

CLASS_DISTRIBUTION = """
WITH labels AS (
    SELECT 'cars' AS dataset, acceptability AS label FROM cars
    UNION ALL SELECT 'biopsies', diagnosis::VARCHAR FROM biopsies
    UNION ALL SELECT 'ballots', party FROM ballots
    UNION ALL SELECT 'shellfish', rings::VARCHAR FROM shellfish)
SELECT dataset, label, count(*) AS n_rows,
       nullif(count(label), 0) / sum(count(label)) OVER (PARTITION BY dataset) AS share
FROM labels GROUP BY dataset, label
"""

PERFORMANCE_HISTOGRAM = """
WITH bins AS (
    SELECT bin::INTEGER AS bin, edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge
    FROM range(8) AS numbers(bin), (SELECT [NULL, 20, 100, 200, 300, 400, 500, 600, NULL] AS edges))
SELECT bin, lower_edge, upper_edge, count(prp) AS n_rows,
       count(prp) / nullif(sum(count(prp)) OVER (), 0) AS share
FROM bins LEFT JOIN machines ON coalesce(prp > lower_edge, true) AND coalesce(prp <= upper_edge, true)
GROUP BY bin, lower_edge, upper_edge
"""

VOTE_AND_PARTY_PROBABILITIES = f"""
WITH counts AS (SELECT field_name, vote_value, party, count(*) AS n FROM ({UNPIVOTED_VOTES})
                WHERE party IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT field_name, vote_value, parties.party,
           coalesce(sum(n) FILTER (counts.party = parties.party), 0)::BIGINT AS n_rows
    FROM counts, (SELECT DISTINCT party FROM counts) AS parties GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY field_name, vote_value) AS p_class_given_value,
       n_rows / sum(n_rows) OVER (PARTITION BY field_name, party) AS p_value_given_class
FROM cells
"""
