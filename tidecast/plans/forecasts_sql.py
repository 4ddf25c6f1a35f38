"""DuckDB reference queries for ``plans.forecasts``."""

from tidecast.plans.series_sql import POINTS

DRAWS = f"""{POINTS},
paths AS (SELECT DISTINCT ON (series_id, origin, sample_no) * FROM forecast_paths),
forecasts AS (SELECT series_id, origin, coalesce(max(len(draws)), 0) AS horizon FROM paths GROUP BY ALL),
draws AS (
    SELECT *, origin + to_hours(2 * step) AS ts FROM (
        SELECT series_id, origin, sample_no, unnest(draws) AS draw, generate_subscripts(draws, 1) AS step FROM paths
    ) WHERE isfinite(draw)
),
steps AS (
    SELECT series_id, origin, step, ts, count(*) AS n_samples, list(draw ORDER BY draw) AS ascending,
           avg(draw) AS mu, var_samp(draw) AS v, count(DISTINCT draw) > 1 AS vary
    FROM draws GROUP BY ALL
),
cases AS (
    SELECT steps.*, cat, value AS actual FROM steps JOIN points USING (series_id, ts) WHERE value IS NOT NULL
)"""


def _quantile_sql(level: str) -> str:
    rank = f"(({level}) * (len(ascending) - 1))"
    lower, upper = (
        f"ascending[CAST({round_fn}({rank}) AS BIGINT) + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


_BAND_QUANTILES = ", ".join(
    f"{_quantile_sql(f'{percent} / 100')} AS p{percent}" for percent in (10, 50, 90)
)
_LOWER_BOUND = _quantile_sql("0.5 - confidence / 200")
_UPPER_BOUND = _quantile_sql("0.5 + confidence / 200")

CONTEXT_WINDOWS = f"""
WITH {DRAWS},
known AS (
    SELECT f.series_id, origin, ts, value
    FROM forecasts f JOIN points p ON f.series_id = p.series_id AND ts <= origin
    QUALIFY row_number() OVER (PARTITION BY f.series_id, origin ORDER BY ts DESC) <= 84
)
SELECT series_id, origin, min(ts) AS context_start,
       coalesce(list(value ORDER BY ts) FILTER (ts IS NOT NULL), []) AS context
FROM forecasts LEFT JOIN known USING (series_id, origin) GROUP BY ALL"""

SAMPLE_QUANTILES = f"""
WITH {DRAWS}
SELECT series_id, origin, ts, count(*) AS n_samples, quantile_cont(draw, 0.1) AS p10,
       quantile_cont(draw, 0.5) AS p50, quantile_cont(draw, 0.9) AS p90
FROM draws GROUP BY ALL"""

RANGE_QUANTILES = f"""
WITH {DRAWS},
spans AS (
    SELECT series_id, origin, last_step - 11 AS first_step, last_step
    FROM (SELECT *, unnest(generate_series(12, horizon, 12)) AS last_step FROM forecasts)
    UNION SELECT series_id, origin, 1, horizon FROM forecasts
),
sums AS (
    SELECT series_id, origin, first_step, last_step, sample_no, sum(draw) AS total
    FROM spans JOIN draws USING (series_id, origin) WHERE step BETWEEN first_step AND last_step
    GROUP BY ALL HAVING count(*) = last_step - first_step + 1
)
SELECT series_id, origin, CAST(first_step AS INTEGER) AS first_step, CAST(last_step AS INTEGER) AS last_step,
       count(*) AS n_paths, quantile_cont(total, 0.1) AS p10, quantile_cont(total, 0.5) AS p50,
       quantile_cont(total, 0.9) AS p90
FROM sums GROUP BY ALL"""

PREDICTION_INTERVALS = f"""
WITH {DRAWS}
SELECT series_id, origin, ts, confidence, {_LOWER_BOUND} AS lower, list_median(ascending) AS median, {_UPPER_BOUND} AS upper
FROM (SELECT *, unnest([60, 80, 95]) AS confidence FROM steps)"""

FORECAST_BESIDE_ACTUALS = f"""
WITH {DRAWS},
shown AS (
    SELECT *, origin + to_hours(2 * step) AS ts
    FROM (SELECT series_id, origin, unnest(generate_series(-84, horizon)) AS step FROM forecasts)
)
SELECT series_id, origin, CAST(step AS INTEGER) AS step, ts, value AS actual, {_BAND_QUANTILES}
FROM shown LEFT JOIN steps USING (series_id, origin, step, ts) LEFT JOIN points USING (series_id, ts)"""

POINT_FORECAST_ERRORS = f"""
WITH {DRAWS}
SELECT series_id, count(*) AS n_cases, sqrt(avg(miss * miss)) AS rmse, median(abs(miss)) AS mad,
       100 * rmse / nullif(max(actual) - min(actual), 0) AS nrmse,
       100 * mad / nullif(max(actual) - min(actual), 0) AS nmad
FROM (SELECT *, list_median(ascending) - actual AS miss FROM cases) GROUP BY series_id"""

QUANTILE_LOSS = f"""
WITH {DRAWS},
levels AS (
    SELECT actual, "percent", "percent" / 100 AS q, {_quantile_sql("q")} AS f
    FROM (SELECT *, CAST(unnest(range(10, 100, 10)) AS INTEGER) AS "percent" FROM cases)
)
SELECT "percent", count(*) AS n_cases,
       2 * sum(if(actual > f, q * (actual - f), (1 - q) * (f - actual))) / nullif(sum(abs(actual)), 0) AS weighted_loss
FROM levels GROUP BY ALL"""

INTERVAL_COVERAGE = f"""
WITH {DRAWS},
intervals AS (
    SELECT confidence, CAST(ceil(step / 12) AS INTEGER) AS lead_day, actual, {_LOWER_BOUND} AS lower, {_UPPER_BOUND} AS upper
    FROM (SELECT *, CAST(unnest(range(60, 100, 5)) AS INTEGER) AS confidence FROM cases)
)
SELECT confidence, lead_day, count(*) AS n_cases,
       count(*) FILTER (actual BETWEEN lower - 1e-9 AND upper + 1e-9) AS n_covered,
       n_covered / n_cases AS coverage, avg(upper - lower) AS mean_width
FROM intervals GROUP BY confidence, lead_day"""

REAL_LIKELIHOOD_SCORES = f"""
WITH {DRAWS}
SELECT series_id, count(*) AS n_cases, avg(ln(2 * pi() * v) / 2 + (actual - mu) ** 2 / (2 * v)) AS gaussian_nll,
       avg(ln(pi() * sqrt(3 * v) / 2) + 2 * ln(1 + (actual - mu) ** 2 / (3 * v))) AS student_nll,
       avg(abs(actual - mu)) AS l1_loss
FROM cases WHERE vary GROUP BY series_id"""

COUNT_LIKELIHOOD_SCORES = f"""
WITH {DRAWS}
SELECT series_id, count(*) AS n_cases,
       -avg(lgamma(actual + r) - lgamma(r) - lgamma(actual + 1) + r * ln(r / (r + mu)) + actual * ln(mu / (r + mu)))
           AS nll
FROM (
    SELECT *, 1 / greatest((v - mu) / (mu * mu), 0.001) AS r FROM cases
    WHERE cat = 3 AND actual >= 0 AND actual = floor(actual) AND n_samples >= 2 AND mu > 0
) GROUP BY series_id"""

SHARE_LIKELIHOOD_SCORES = f"""
WITH {DRAWS}
SELECT series_id, count(*) AS n_cases,
       -avg(lgamma(c) - lgamma(a) - lgamma(c - a) + (a - 1) * ln(x) + (c - a - 1) * ln(1 - x)) AS nll
FROM (
    SELECT series_id, greatest(mu * (1 - mu) / v - 1, 1) AS c, mu * c AS a,
           least(greatest(actual, 0.000001), 0.999999) AS x
    FROM cases WHERE cat = 4 AND actual BETWEEN 0 AND 1 AND vary AND mu > 0 AND mu < 1
) GROUP BY series_id"""
