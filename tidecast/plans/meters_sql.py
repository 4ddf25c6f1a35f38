"""DuckDB SQL reference queries for ``plans.meters``."""

from tidecast.plans.shared_sql import day_first_timestamp, finite_or_null
from tidecast.sources.tables import MEASURES

_MEASURES = ", ".join(MEASURES)
_FINITE_MEASURES = ", ".join(
    f"{finite_or_null(measure)} AS {measure}" for measure in MEASURES
)

READINGS = f"""
readings AS (
    SELECT *, time_bucket(INTERVAL 2 HOUR, ts) AS bucket FROM (
        SELECT meter_id, {day_first_timestamp("reading_date", "reading_time")} AS ts, received_at, {_FINITE_MEASURES}
        FROM meter_readings
    ) WHERE ts IS NOT NULL
)"""

_LONG = f"{READINGS}, long AS (FROM readings UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURES})))"

METER_MISSING_RATE = f"""
SELECT meter_id, coalesce(name, 'all') AS measure, count(*) AS n_cells,
       count(*) - count({finite_or_null("value")}) AS n_missing, 100 * n_missing / n_cells AS missing_percent
FROM meter_readings UNPIVOT INCLUDE NULLS (value FOR name IN ({_MEASURES}))
GROUP BY GROUPING SETS ((meter_id, name), (meter_id))"""

METER_FREQUENCY_CHECK = f"""
WITH {READINGS},
gaps AS (
    SELECT meter_id, count(*) AS n, date_diff('second', lag(ts) OVER (PARTITION BY meter_id ORDER BY ts), ts) AS gap
    FROM readings GROUP BY meter_id, ts
),
frequency AS (SELECT gap FROM gaps WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap LIMIT 1),
usual AS (
    SELECT meter_id, gap AS usual_gap FROM gaps WHERE gap IS NOT NULL GROUP BY meter_id, gap
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, gap) = 1
)
SELECT meter_id, count(*) AS n_times, CAST(sum(n - 1) AS BIGINT) AS n_repeats, usual_gap, max(gap) AS longest_gap,
       count(*) FILTER (is_break) AS n_breaks, n_breaks = 0 AND n_repeats = 0 AS regular
FROM (SELECT *, gap <> (FROM frequency) AS is_break FROM gaps) LEFT JOIN usual USING (meter_id)
GROUP BY meter_id, usual_gap"""

UNMETERED_ENERGY = f"""
WITH {READINGS}
SELECT meter_id, ts,
       global_active_power * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS unmetered_wh
FROM readings"""

METER_LONG_FORMAT = f"WITH {_LONG} SELECT meter_id, ts, measure, value FROM long"

METER_FORWARD_FILL = f"""
WITH {READINGS}, means AS (SELECT meter_id, ts, avg(voltage) AS voltage FROM readings GROUP BY ALL)
SELECT m.meter_id, m.ts, m.voltage, known.voltage AS filled, known.ts AS source_ts
FROM means m
ASOF LEFT JOIN (FROM means WHERE voltage IS NOT NULL) known ON m.meter_id = known.meter_id AND m.ts >= known.ts"""

METER_DAY_AHEAD_EXAMPLES = f"""
WITH {READINGS},
means AS (SELECT meter_id, bucket, avg(global_active_power) AS power FROM readings GROUP BY ALL),
series AS (
    SELECT meter_id, min(bucket) AS first, list(power ORDER BY bucket) AS powers
    FROM (
        SELECT meter_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 2 HOUR)) AS bucket
        FROM means GROUP BY 1
    ) LEFT JOIN means USING (meter_id, bucket) GROUP BY 1
)
SELECT meter_id, first + to_hours(2 * (e + 95)) AS target_ts, powers[e + 1:e + 84] AS inputs, powers[e + 96] AS target
FROM (SELECT *, unnest(range(len(powers) - 95)) AS e FROM series)"""

HOUSEHOLD_POWER_EXPORT = f"""
WITH {_LONG},
sums AS (SELECT meter_id, measure, bucket, sum(value) AS total FROM long GROUP BY ALL),
series AS (
    SELECT meter_id, measure, strftime(min(bucket), '%Y-%m-%d %H:%M:%S') AS start,
           list(coalesce(total, 0) ORDER BY bucket) AS target
    FROM (
        SELECT meter_id, measure, unnest(generate_series(min(bucket), max(bucket), INTERVAL 2 HOUR)) AS bucket
        FROM sums GROUP BY 1, 2
    ) LEFT JOIN sums USING (meter_id, measure, bucket) GROUP BY 1, 2
)
SELECT meter_id, measure, 'test' AS split, start, target FROM series
UNION ALL
SELECT meter_id, measure, 'train', start, target[:len(target) - 503] FROM series WHERE len(target) >= 504"""

METER_GRID_UPSERT = f"""
WITH {READINGS}
SELECT meter_id, bucket AS ts, count(*) AS n_readings, coalesce(sum(global_active_power), 0) AS power_sum,
       max(received_at) AS updated_at
FROM (
    FROM readings QUALIFY row_number() OVER (
        PARTITION BY meter_id, ts ORDER BY received_at DESC, global_active_power DESC NULLS LAST
    ) = 1
) GROUP BY meter_id, bucket"""

# Expected rows of the trained model's forecast, excluding the quantile columns.
HOUSEHOLD_ACTUALS = f"""
SELECT meter_id, measure, CAST(start AS TIMESTAMP) + to_hours(2 * i) AS ts, target[i + 1] AS actual
FROM (SELECT *, unnest(range(len(target) - 503, len(target) - 419)) AS i FROM ({HOUSEHOLD_POWER_EXPORT}))
WHERE split = 'test' AND len(target) >= 588"""
