"""DuckDB SQL reference queries for ``plans.plants``."""

from tidecast.plans.shared_sql import CLASS_NAMES, feed_lines, finite_or_null, number

FEATURES = "[" + ", ".join(finite_or_null(f"x{i}") for i in range(1, 5)) + "]"

# Traverses the stored tree for each row of ``items(item, features)``, producing ``leaves(item, class_no, class_name)``.
TREE_TRAVERSAL = f"""{CLASS_NAMES},
nodes AS (
    SELECT node, CAST(weights[5 * node + 1] AS BIGINT) AS feature, weights[5 * node + 2] AS threshold,
           weights[5 * node + 3] AS below, weights[5 * node + 4] AS above,
           CAST(weights[5 * node + 5] AS INTEGER) AS class_no
    FROM (SELECT weights, unnest(range(shape[1])) AS node FROM model_weights WHERE tensor = 'plant_tree.nodes')
),
walk AS (
    SELECT item, features, CAST(0 AS BIGINT) AS node FROM items WHERE len(features) = 4 AND list_count(features) = 4
    UNION ALL
    SELECT item, features, CAST(if(features[feature] <= threshold, below, above) AS BIGINT)
    FROM walk JOIN nodes USING (node) WHERE feature > 0
),
leaves AS (
    SELECT item, class_no, class_name
    FROM walk JOIN nodes USING (node) LEFT JOIN (FROM names WHERE dataset = 'plant') USING (class_no)
    WHERE feature < 0
)"""

BLOCK_SAMPLE = f"""
SELECT row_id, position, label, {FEATURES} AS features
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position FROM feature_rows)
WHERE position % 50 >= 40 QUALIFY position < max(position) OVER ()"""

PAYLOAD_SCORING = f"""
WITH RECURSIVE {feed_lines("payload")},
items AS (SELECT [file_id, line_no] AS item, [{number("x")} FOR x IN string_split(line, ',')] AS features FROM lines),
{TREE_TRAVERSAL},
answers AS (
    SELECT item[1] AS file_id, CAST(count(*) AS INTEGER) AS n,
           string_agg(coalesce(class_name, '') || chr(10), '' ORDER BY item) AS answer
    FROM items LEFT JOIN leaves USING (item) GROUP BY 1 HAVING count(class_no) = count(*)
)
SELECT file_id,
       CASE WHEN content_type IS DISTINCT FROM 'text/csv' THEN 415 WHEN n IS NULL THEN 400 ELSE 200 END AS status,
       if(status = 200, n, 0) AS n_records, if(status = 200, answer, NULL) AS response
FROM landed_files LEFT JOIN answers USING (file_id) WHERE feed = 'payload'"""
