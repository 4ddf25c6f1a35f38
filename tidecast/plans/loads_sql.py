"""DuckDB SQL reference queries for ``plans.loads``."""

from tidecast.plans.shared_sql import finite_or_null, share

_CELLS = f"""
steps AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY matrix_id ORDER BY line_no) - 1 AS INTEGER) AS step,
           {share("count(*) OVER (PARTITION BY matrix_id)", 0.8)} AS m,
           max(len(loads)) OVER (PARTITION BY matrix_id) AS width
    FROM load_matrix
),
cells AS (
    SELECT matrix_id, step, m, if(step < m, 'train', 'test') AS split, CAST(c AS INTEGER) AS column_no,
           {finite_or_null("loads[c + 1]")} AS cell
    FROM (SELECT *, unnest(range(width)) AS c FROM steps)
)"""

LOAD_MATRIX_EXPORT = f"""
WITH {_CELLS}
SELECT matrix_id, step, split, CASE WHEN step < m // 2 THEN 0 WHEN step < m THEN 1 END AS shard,
       list(scaled ORDER BY column_no) AS scaled
FROM (SELECT *, cell / nullif(max(cell) OVER (PARTITION BY matrix_id, column_no), 0) AS scaled FROM cells)
GROUP BY ALL"""

MAX_NORMALIZE_ON_TRAINING = f"""
WITH {_CELLS}
SELECT matrix_id, step, column_no, split,
       cell / nullif(max(cell) FILTER (step < m) OVER (PARTITION BY matrix_id, column_no), 0) AS scaled
FROM cells"""

SEQUENCE_FEATURES = f"""
WITH {_CELLS},
lines AS (
    SELECT matrix_id, step, list(coalesce(cell, 0) ORDER BY column_no) AS y, list(CAST(0 AS DOUBLE)) AS zeros
    FROM cells GROUP BY ALL
)
SELECT matrix_id, step,
       [coalesce(lag(y, 3) OVER w, zeros), coalesce(lag(y, 2) OVER w, zeros), coalesce(lag(y, 1) OVER w, zeros)] AS x, y
FROM lines WINDOW w AS (PARTITION BY matrix_id ORDER BY step)"""

SHARD_WITH_OVERLAP = f"""
WITH {_CELLS}
SELECT matrix_id, CAST(i AS INTEGER) AS shard, step, line_no, step >= (i + 1) * m // 5 AS borrowed
FROM (SELECT *, unnest(range(5)) AS i FROM steps WHERE step < m)
WHERE i * m // 5 < (i + 1) * m // 5 AND step >= i * m // 5 AND step < (i + 1) * m // 5 + 191"""
