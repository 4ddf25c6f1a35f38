"""DuckDB SQL reference queries for ``plans.scores``."""

from tidecast.plans.shared_sql import CLASS_NAMES

_CLASSES = """
scores AS (SELECT DISTINCT ON (score_id) * FROM class_scores),
shifted AS (
    SELECT score_id, model, dataset, label, len(logits) AS n_classes, unnest(logits) AS logit,
           unnest(logits) - list_max(logits) AS lowered, CAST(generate_subscripts(logits, 1) - 1 AS INTEGER) AS class_no
    FROM scores WHERE len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
),
classes AS (
    SELECT *, lowered - ln(sum(exp(lowered)) OVER (PARTITION BY score_id)) AS log_probability,
           CAST(row_number() OVER (PARTITION BY score_id ORDER BY logit DESC, class_no) AS INTEGER) AS rank
    FROM shifted
)"""

TOP_FIVE_CLASSES = f"""
WITH {_CLASSES}
SELECT score_id, rank, class_no, exp(log_probability) AS probability FROM classes WHERE rank <= 5"""

CLASSIFIER_ACCURACY = f"""
WITH {_CLASSES}
SELECT model, count(*) AS n_scores, count(rank) AS n_judged, count(*) FILTER (rank = 1) AS n_correct,
       n_correct / nullif(n_judged, 0) AS accuracy
FROM scores LEFT JOIN (SELECT score_id, rank FROM classes WHERE class_no = label) USING (score_id) GROUP BY model"""

CLASSIFIER_CROSS_ENTROPY = f"""
WITH {_CLASSES}
SELECT model, label, count(*) AS n_judged, -avg(log_probability) AS mean_loss
FROM classes WHERE class_no = label GROUP BY ALL"""

NAMED_CONFUSION_COUNTS = f"""
WITH {_CLASSES}, {CLASS_NAMES}
SELECT model, c.dataset, label, c.class_no AS predicted, count(*) AS n, truth.class_name AS label_name,
       guess.class_name AS predicted_name
FROM classes c
LEFT JOIN names truth ON truth.dataset = c.dataset AND truth.class_no = label
LEFT JOIN names guess ON guess.dataset = c.dataset AND guess.class_no = c.class_no
WHERE rank = 1 AND label IS NOT NULL GROUP BY ALL"""

VECTOR_MATH = """
WITH halves AS (
    SELECT vec_id, len(embedding) // 2 AS h, CAST(embedding[:h] AS DOUBLE[]) AS x,
           CAST(embedding[h + 1:2 * h] AS DOUBLE[]) AS y
    FROM embeddings WHERE len(embedding) >= 6 AND len(list_filter(embedding, lambda v: isfinite(v))) = len(embedding)
)
SELECT vec_id, [x[i] * y[i] FOR i IN range(1, h + 1)] AS product, [exp(v) FOR v IN x] AS exponential,
       list_dot_product(x, y) AS dot, sqrt(list_dot_product(x, x)) AS norm, list_sum(x) AS total, y[2:3] AS middle,
       CAST([4, 4] AS DOUBLE[]) || y[3:] AS patched
FROM halves"""
