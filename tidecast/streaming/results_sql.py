"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tidecast.plans.forecasts_sql import DRAWS
from tidecast.plans.ingest_sql import bar_field
from tidecast.plans.plants_sql import FEATURES, TREE_TRAVERSAL
from tidecast.plans.runs_sql import EPOCHS
from tidecast.plans.shared_sql import feed_lines, integer
from tidecast.plans.trading_sql import BARS

STREAM_BAR_FILE_INGEST = f"""
WITH {feed_lines("bars")},
judged AS (
    SELECT file_id, len(string_split(line, ',')) <= len(string_split(header, ',')) AS is_kept,
           {integer(bar_field("TradedVolume"))} AS traded
    FROM lines WHERE line_no > 1
)
SELECT file_id, count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_rejected,
       CAST(coalesce(sum(traded) FILTER (is_kept), 0) AS BIGINT) AS volume
FROM files LEFT JOIN judged USING (file_id) GROUP BY file_id"""

STREAM_MINUTE_VOLUME = f"""
WITH {BARS}
SELECT mnemonic, date_trunc('minute', ts) AS ts, count(*) AS n_bars,
       CAST(coalesce(sum(traded_volume), 0) AS BIGINT) AS volume, avg(start_price) AS mean_price
FROM bars WHERE mnemonic IS NOT NULL GROUP BY 1, 2"""

STREAM_FORECAST_ERRORS = f"""
WITH {DRAWS}
SELECT series_id, origin, n_paths, count(actual) AS n_scored, sqrt(avg((mu - actual) ** 2)) AS rmse
FROM (SELECT series_id, origin, count(*) AS n_paths FROM paths GROUP BY ALL)
LEFT JOIN cases USING (series_id, origin) GROUP BY ALL"""

STREAM_TRAINING_MONITOR = f"""
WITH {EPOCHS}
SELECT run_id, max(epoch) AS last_epoch, last(loss ORDER BY epoch) AS last_loss, min(loss) AS best_loss,
       min(epoch) FILTER (loss - lowest <= 1e-9) AS best_epoch, last_epoch - best_epoch AS epochs_since_best
FROM (SELECT *, min(loss) OVER (PARTITION BY run_id) AS lowest FROM epochs WHERE split = 'train') GROUP BY run_id"""

STREAM_FEATURE_SCORING = f"""
WITH RECURSIVE items AS (SELECT row_id AS item, {FEATURES} AS features FROM feature_rows), {TREE_TRAVERSAL}
SELECT item AS row_id, class_no, class_name FROM items LEFT JOIN leaves USING (item)"""
