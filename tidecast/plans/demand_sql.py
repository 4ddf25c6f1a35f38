"""DuckDB reference query for ``plans.demand``."""

SUPPLIER_DEMAND_RECORDS = """
WITH lines AS (
    SELECT l_suppkey AS supplier_id, l_orderkey, CAST(l_shipdate AS DATE) AS day,
           CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity
    FROM lineitem WHERE l_suppkey IS NOT NULL
),
shipped AS (SELECT supplier_id, day, sum(quantity) AS shipped FROM lines WHERE day IS NOT NULL GROUP BY ALL),
ordered AS (
    SELECT supplier_id, CAST(o_orderdate AS DATE) + 7 AS day, sum(quantity) AS ordered
    FROM lines JOIN orders ON l_orderkey = o_orderkey GROUP BY 1, 2
),
counted AS (SELECT CAST(o_orderdate AS DATE) + 7 AS day, CAST(count(*) AS DOUBLE) AS n_orders FROM orders GROUP BY 1),
days AS (
    SELECT supplier_id, last_day, CAST(unnest(generate_series(first_day, last_day + 7, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT supplier_id, min(day) AS first_day, max(day) AS last_day FROM shipped GROUP BY 1)
)
SELECT supplier_id, strftime(min(day), '%Y-%m-%d 00:00:00') AS start,
       list(coalesce(shipped, 0) ORDER BY day) FILTER (day <= last_day) AS target, s_nationkey AS cat,
       [list(coalesce(ordered, 0) ORDER BY day), list(coalesce(n_orders, 0) ORDER BY day)] AS dynamic_feat
FROM days
LEFT JOIN shipped USING (supplier_id, day)
LEFT JOIN ordered USING (supplier_id, day)
LEFT JOIN counted USING (day)
LEFT JOIN supplier ON s_suppkey = supplier_id
GROUP BY supplier_id, s_nationkey"""
