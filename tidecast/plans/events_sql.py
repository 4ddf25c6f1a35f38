"""DuckDB reference queries for ``plans.events``."""

from tidecast.plans.shared_sql import finite_or_null, share

_FITTED = f"""
hours AS (
    SELECT event_type, date_trunc('hour', ts) AS ts, sum({finite_or_null("value")}) AS total
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT event_type, ts, coalesce(total, 0) AS total, count(*) OVER (PARTITION BY event_type) AS n
    FROM (SELECT event_type, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hours GROUP BY 1)
    LEFT JOIN hours USING (event_type, ts)
),
changes AS (
    SELECT event_type, ts, total, lag(total) OVER w AS previous, total - previous AS y,
           row_number() OVER w <= {share("n", 0.7)} AS trains
    FROM grid WHERE n >= 3 WINDOW w AS (PARTITION BY event_type ORDER BY ts) QUALIFY previous IS NOT NULL
),
pairs AS (SELECT *, lag(y, 1, 0) OVER (PARTITION BY event_type ORDER BY ts) AS x FROM changes),
scaled AS (
    SELECT *, 2 * (x - x_min) / x_range - 1 AS xs, 2 * (y - y_min) / y_range - 1 AS ys
    FROM pairs JOIN (
        SELECT event_type, min(x) AS x_min, coalesce(nullif(max(x) - min(x), 0), 1) AS x_range,
               min(y) AS y_min, coalesce(nullif(max(y) - min(y), 0), 1) AS y_range
        FROM pairs WHERE trains GROUP BY 1
    ) USING (event_type)
),
line AS (
    SELECT if(min(xs) < max(xs), regr_slope(ys, xs), 0) AS slope, avg(ys) - slope * avg(xs) AS intercept
    FROM scaled WHERE trains
),
fitted AS (
    SELECT *, ((SELECT slope FROM line) * xs + (SELECT intercept FROM line) + 1) * y_range / 2 + y_min AS change
    FROM scaled
)"""

_ERROR_METRICS = """count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse, median(abs(miss)) AS mad,
       100 * rmse / nullif(max(total) - min(total), 0) AS nrmse,
       100 * mad / nullif(max(total) - min(total), 0) AS nmad"""

HOURLY_EVENT_FORECAST_ERRORS = f"""
WITH {_FITTED}
SELECT event_type, {_ERROR_METRICS}
FROM (SELECT *, previous + change - total AS miss FROM fitted) WHERE NOT trains GROUP BY event_type"""

FORECAST_ANCHOR_COMPARISON = f"""
WITH {_FITTED}
SELECT event_type, anchor, {_ERROR_METRICS}
FROM (
    SELECT *, 'previous' AS anchor, previous + change - total AS miss FROM fitted
    UNION ALL SELECT *, 'current', change FROM fitted
    UNION ALL SELECT *, 'stale', lag(total + change) OVER (PARTITION BY event_type ORDER BY ts) - total FROM fitted
) WHERE NOT trains GROUP BY event_type, anchor"""
