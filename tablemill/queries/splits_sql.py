"""DuckDB SQL for the chronological split, the only non-random split query."""

SHELLFISH_CHRONOLOGICAL_SPLIT = """
SELECT row_id, row_position, CASE WHEN row_position <= 3133 * n // 4177 THEN 'train' ELSE 'test' END AS split
FROM (SELECT row_id, row_number() OVER (ORDER BY recorded_at, row_id) AS row_position, count(*) OVER () AS n
      FROM shellfish)
"""
