"""DuckDB SQL reference queries for ``plans.trading``."""

from tidecast.plans.shared_sql import finite_or_null, share, year_first_timestamp

BARS = f"""
bars AS (
    SELECT * FROM (
        SELECT bar_id, mnemonic, {year_first_timestamp("trade_date", "trade_time")} AS ts,
               {finite_or_null("start_price")} AS start_price, traded_volume
        FROM trade_bars
    ) WHERE ts IS NOT NULL
)"""

_SECURITY_MINUTES = f"""{BARS},
minutes AS (
    SELECT mnemonic, date_trunc('minute', ts) AS ts, count(*) AS n_bars, avg(start_price) AS mean_price,
           avg(traded_volume) AS mean_volume, CAST(sum(traded_volume) AS BIGINT) AS total
    FROM bars WHERE mnemonic IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT * FROM (
        SELECT mnemonic, CAST(ts AS DATE) AS day, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
        FROM minutes GROUP BY 1, 2
    ) LEFT JOIN minutes USING (mnemonic, ts)
)"""

KEEP_FIRST_DATE = f"""
SELECT bar_id, file_name, mnemonic, trade_date, {year_first_timestamp("trade_date", "trade_time")} AS ts
FROM trade_bars
QUALIFY trade_date = first_value(trade_date) OVER (PARTITION BY file_name ORDER BY bar_id)"""

SELECT_SERIES_SLICE = f"""
WITH {BARS}
SELECT bar_id, ts, start_price, traded_volume FROM bars
WHERE mnemonic = 'QZX0' AND ts BETWEEN TIMESTAMP '2021-03-05 13:00:00' AND TIMESTAMP '2021-03-05 15:00:00'"""

FIRST_BARS_PER_SECURITY = f"""
WITH {BARS}
SELECT mnemonic, CAST(row_number() OVER (PARTITION BY mnemonic ORDER BY ts, bar_id) AS INTEGER) AS rank,
       bar_id, ts, start_price, traded_volume
FROM bars WHERE mnemonic IS NOT NULL QUALIFY rank <= 5"""

MARKET_MINUTE_VOLUME = f"""
WITH {BARS},
minutes AS (SELECT date_trunc('minute', ts) AS ts, count(*) AS n, sum(traded_volume) AS total FROM bars GROUP BY 1)
SELECT ts, coalesce(n, 0) AS n_bars, CAST(coalesce(total, 0) AS BIGINT) AS volume
FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts FROM minutes)
LEFT JOIN minutes USING (ts)"""

SECURITY_MINUTE_GRID = f"""
WITH {_SECURITY_MINUTES}
SELECT mnemonic, ts, coalesce(n_bars, 0) AS n_bars, mean_price, mean_volume,
       last_value(mean_price IGNORE NULLS) OVER (PARTITION BY mnemonic, day ORDER BY ts) AS price,
       coalesce(mean_volume, 0) AS volume
FROM grid"""

BAR_LAG_FEATURES = f"""
WITH {BARS}
SELECT bar_id, mnemonic, ts,
       coalesce(lag(start_price) OVER w, 0) AS price_lag1, coalesce(lag(traded_volume) OVER w, 0) AS volume_lag1,
       coalesce(start_price, 0) AS price_lag0, coalesce(traded_volume, 0) AS volume_lag0
FROM bars WHERE mnemonic IS NOT NULL
WINDOW w AS (PARTITION BY mnemonic ORDER BY ts, bar_id)"""

VOLUME_SUPERVISED_TABLE = f"""
WITH {_SECURITY_MINUTES},
changes AS (
    SELECT mnemonic, day, ts, coalesce(total, 0) - lag(coalesce(total, 0)) OVER w AS y,
           row_number() OVER w <= {share("count(*) OVER (PARTITION BY mnemonic, day)", 0.7)} AS trains
    FROM grid WINDOW w AS (PARTITION BY mnemonic, day ORDER BY ts)
    QUALIFY y IS NOT NULL AND count(*) OVER (PARTITION BY mnemonic, day) >= 3
),
pairs AS (SELECT *, lag(y, 1, 0) OVER (PARTITION BY mnemonic, day ORDER BY ts) AS x FROM changes),
ranges AS (
    SELECT mnemonic, day, min(x) AS x_min, coalesce(nullif(max(x) - min(x), 0), 1) AS x_range,
           min(y) AS y_min, coalesce(nullif(max(y) - min(y), 0), 1) AS y_range
    FROM pairs WHERE trains GROUP BY ALL
)
SELECT mnemonic, ts, if(trains, 'train', 'test') AS split, x, y,
       2 * (x - x_min) / x_range - 1 AS x_scaled, 2 * (y - y_min) / y_range - 1 AS y_scaled
FROM pairs JOIN ranges USING (mnemonic, day)"""

AFTERNOON_MINUTES = f"""{BARS},
minutes AS (
    SELECT mnemonic, date_trunc('minute', ts) AS ts, avg(start_price) AS price, avg(traded_volume) AS volume
    FROM bars WHERE mnemonic IS NOT NULL AND CAST(ts AS TIME) BETWEEN '13:00' AND '15:00' GROUP BY 1, 2
),
afternoons AS (
    SELECT mnemonic, day, ts, last_value(price IGNORE NULLS) OVER w AS price, coalesce(volume, 0) AS volume,
           if(row_number() OVER w <= {share("n", 0.7)}, 'train', 'test') AS split
    FROM (
        SELECT mnemonic, CAST(ts AS DATE) AS day, date_diff('minute', min(ts), max(ts)) + 1 AS n,
               unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
        FROM minutes GROUP BY 1, 2
    ) LEFT JOIN minutes USING (mnemonic, ts)
    WHERE n >= 10 WINDOW w AS (PARTITION BY mnemonic, day ORDER BY ts)
)"""

PRICE_VOLUME_SEQUENCES = f"""
WITH {AFTERNOON_MINUTES},
changes AS (
    SELECT *, [coalesce(price - lag(price) OVER w, 0), coalesce(volume - lag(volume) OVER w, 0)] AS y
    FROM afternoons WINDOW w AS (PARTITION BY mnemonic, day ORDER BY ts)
)
SELECT mnemonic, ts, split, [lag(y, 3, [0, 0]) OVER w, lag(y, 2, [0, 0]) OVER w, lag(y, 1, [0, 0]) OVER w] AS x, y
FROM changes WINDOW w AS (PARTITION BY mnemonic, day ORDER BY ts)"""

# Expected rows of market_volume_forecast and price_volume_forecast, excluding the prediction columns.
MARKET_TEST_MINUTES = f"""
WITH {BARS}, volumes AS (SELECT date_trunc('minute', ts) AS ts, sum(traded_volume) AS total FROM bars GROUP BY 1)
SELECT ts, CAST(coalesce(total, 0) AS BIGINT) AS actual, lag(actual) OVER (PARTITION BY day ORDER BY ts) AS previous
FROM (
    SELECT day, unnest(generate_series(day + TIME '14:39', day + TIME '15:09', INTERVAL 1 MINUTE)) AS ts
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM bars)
) LEFT JOIN volumes USING (ts) QUALIFY previous IS NOT NULL"""

SECURITY_TEST_MINUTES = f"""
WITH {AFTERNOON_MINUTES} SELECT mnemonic, ts, price, volume FROM afternoons WHERE split = 'test'"""
