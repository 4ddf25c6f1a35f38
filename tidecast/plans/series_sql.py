"""DuckDB SQL reference queries for ``plans.series`` and ``plans.series_models``."""

from tidecast.plans.shared_sql import finite_or_null, share

POINTS = f"""
points AS (
    SELECT series_id, cat, n, i, start_ts + to_hours(2 * i) AS ts, {finite_or_null("raw")} AS value
    FROM (
        SELECT series_id, start_ts, cat, len(target) AS n, unnest(target) AS raw, unnest(range(len(target))) AS i
        FROM series_records
    )
)"""

_SERIES_WINDOW = "(PARTITION BY series_id ORDER BY i)"
_CATEGORY_SUMS = ", ".join(
    f"sum(value) FILTER (cat = {category}) AS cat_{category}" for category in range(5)
)

CATEGORY_WIDE_FORMAT = f"WITH {POINTS} SELECT ts, {_CATEGORY_SUMS} FROM points WHERE cat BETWEEN 0 AND 4 GROUP BY ts"

DATASET_STATISTICS = """
WITH sets AS (
    SELECT *, list_filter(target, lambda x: isfinite(x)) AS known FROM (
        SELECT 'test' AS split, target, cat, dynamic_feat FROM series_records
        UNION ALL
        SELECT 'train', target[:len(target) - 503], cat, dynamic_feat FROM series_records WHERE len(target) >= 504
    )
),
pooled AS (
    SELECT split, min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value, avg(abs(x)) AS mean_abs,
           bool_and(x = floor(x)) AS whole
    FROM (SELECT split, unnest(known) AS x FROM sets) GROUP BY split
)
SELECT split, count(*) AS n_series, CAST(sum(len(target)) AS BIGINT) AS n_observations,
       avg(len(target)) AS mean_length, min_value, mean_value, max_value, mean_abs,
       coalesce(whole, true) AS all_integer, bool_or(len(known) < len(target)) AS has_missing,
       count(cat) > 0 AS has_cat, count(dynamic_feat) > 0 AS has_dynamic_feat
FROM sets LEFT JOIN pooled USING (split) GROUP BY ALL"""

SERIES_DIFFERENCE = f"""
WITH {POINTS}
SELECT series_id, ts, value, value - lag(value) OVER {_SERIES_WINDOW} AS change, coalesce(change, 0) AS change_or_zero
FROM points"""

SEASONAL_FEATURES = f"""
WITH {POINTS}
SELECT series_id, ts, value, lag(value, 12) OVER w AS day_ago, lag(value, 84) OVER w AS week_ago,
       lag(value, 360) OVER w AS month_ago, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(day(ts) AS INTEGER) AS day_of_month
FROM points WINDOW w AS {_SERIES_WINDOW}"""

SLIDING_EXAMPLES = f"""
SELECT series_id, CAST(e AS INTEGER) AS example_no, known[e + 1:e + 84] AS inputs, known[e + 96] AS target,
       start_ts + to_hours(2 * (e + 95)) AS target_ts
FROM (
    SELECT *, unnest(range(len(known) - 95)) AS e
    FROM (SELECT series_id, start_ts, [{finite_or_null("x")} FOR x IN target] AS known FROM series_records)
)"""

ATTACH_COVARIATES = f"""
SELECT series_id, start_ts + to_hours(2 * i) AS ts, i >= len(target) AS future, {finite_or_null("target[i + 1]")} AS value,
       cat, coalesce([{finite_or_null("feature[i + 1]")} FOR feature IN dynamic_feat], []) AS features,
       coalesce(list_count(features), 0) = len(features) AS complete
FROM (SELECT *, unnest(range(len(target) + 84)) AS i FROM series_records)"""

FUTURE_INDEX = """
SELECT series_id, CAST(step AS INTEGER) AS step, origin, origin + to_hours(2 * step) AS ts
FROM (
    SELECT series_id, start_ts + to_hours(2 * (len(target) - 1)) AS origin, unnest(range(1, 85)) AS step
    FROM series_records WHERE len(target) > 0
)"""

SPLIT_BY_FRACTION = f"""
WITH {POINTS}
SELECT series_id, ts, value,
       CASE WHEN i < {share(share("n", 0.7), 0.8)} THEN 'train'
            WHEN i < {share("n", 0.7)} THEN 'validation' ELSE 'test' END AS split
FROM points"""

MINMAX_SCALE_AND_RESTORE = f"""
WITH {POINTS},
ranges AS (
    SELECT series_id, min(value) AS low, if(max(value) = low, 1, max(value) - low) AS span
    FROM points WHERE i < {share("n", 0.7)} GROUP BY series_id
)
SELECT series_id, ts, if(i < {share("n", 0.7)}, 'train', 'test') AS split, 2 * (value - low) / span - 1 AS scaled,
       if(low IS NULL, NULL, value) AS restored
FROM points LEFT JOIN ranges USING (series_id)"""

RECORD_FORMAT_EXPORT = f"""
SELECT series_id, unnest(['json', 'json_gzip', 'parquet']) AS format,
       strftime(start_ts, '%Y-%m-%d %H:%M:%S') AS start, [{finite_or_null("x")} FOR x IN target] AS target, cat,
       [[{finite_or_null("x")} FOR x IN feature] FOR feature IN dynamic_feat] AS dynamic_feat
FROM series_records"""

SERIES_MODEL_STORE = f"""
WITH {POINTS},
lines AS (
    SELECT series_id, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT series_id, lag(value) OVER {_SERIES_WINDOW} AS x, value AS y FROM points)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY series_id HAVING count(DISTINCT x) >= 2
)
SELECT series_id, n_pairs, slope, intercept, start_ts + to_hours(2 * len(target)) AS next_ts,
       intercept + slope * {finite_or_null("target[-1]")} AS forecast
FROM lines JOIN series_records USING (series_id)"""
