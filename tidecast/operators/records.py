"""Series records: one regularly spaced time series per row.

A record has a ``start_ts`` and a ``target`` array whose element i is at ``start_ts + i * freq``. It may also
have a category ``cat`` and ``dynamic_feat``, a list of feature series aligned to the start of the target. Each
series is stored in order in a single row, so lags and windows are array lookups and need no shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.arrays import (
    fill_non_finite,
    slice_before,
    index_range,
    slice_from,
)
from tidecast.functions.timestamps import (
    MICROSECOND,
    periods_between,
    shift,
    since_epoch,
)
from tidecast.functions.values import finite, integer_divide
from tidecast.operators.prepare import to_long, with_column_computed_once
from tidecast.operators.skew import detect_hot_keys, lookup_join, salted_join
from tidecast.operators.splits import horizon_training_length

_LOOKUP_CHUNK_SIZE = 128
_SHARED_CHUNK_SIZE = 1024


def series_length() -> Column:
    """Return the number of values in a record, including missing values."""
    return F.array_size("target")


def last_timestamp(freq: timedelta) -> Column:
    """Return the timestamp of a record's last value, which is the origin of its next forecast."""
    return shift("start_ts", series_length() - 1, freq)


def value_at(position: Column) -> Column:
    """Return the target value at ``position``, or NULL if it is missing or out of bounds."""
    return finite(F.get("target", position))


def features_at(position: Column) -> Column:
    """Return each feature's value at ``position``, with NULL where it is missing or out of bounds."""
    return F.transform("dynamic_feat", lambda feature: finite(F.get(feature, position)))


def _to_dense_array(
    positions: Column, values: Column, length: Column, fill: float | None
) -> Column:
    """Build an array of ``length`` with the finite ``values`` at ascending ``positions`` and ``fill`` elsewhere."""

    def fill_gap(left: Column, right: Column) -> Column:
        return F.array_repeat(
            F.lit(fill).cast("double"),
            (right - F.coalesce(left, F.lit(-1)) - 1).cast("int"),
        )

    def left_pad_value(value: Column, i: Column) -> Column:
        value_array = F.array(finite(value.cast("double"), fill))
        previous = F.get(positions, i - 1)
        return F.when(positions[i] - previous == 1, value_array).otherwise(
            F.concat(fill_gap(previous, positions[i]), value_array)
        )

    return F.concat(
        F.flatten(F.transform(values, left_pad_value)),
        fill_gap(F.try_element_at(positions, F.lit(-1)), length),
    )


def _collect_sorted_by_time(time_col: str, columns: Sequence[str]) -> Column:
    """Collect ``columns`` into structs sorted by epoch ``_micros``, which makes in-array time arithmetic cheaper."""
    return F.sort_array(
        F.collect_list(
            F.struct(since_epoch(time_col, MICROSECOND).alias("_micros"), *columns)
        )
    )


def pack_series(
    buckets: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    freq: timedelta,
    fill: float | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Pack time buckets of ``freq`` into one record per key and ``measure``, from its first bucket to its last.

    Empty buckets need no input rows and are set to ``fill``, like missing values. Only non-empty buckets are shuffled
    and gaps are materialised only in the final record, so an outlier timestamp shuffles no more than any other row.
    """
    packed = buckets.groupBy(*keys).agg(
        F.min(time_col).alias("start_ts"),
        _collect_sorted_by_time(time_col, measures).alias("points"),
    )
    start_micros = F.col("points")[0]["_micros"]
    positions = F.transform(
        "points._micros",
        lambda micros: integer_divide(micros - start_micros, freq // MICROSECOND),
    ).alias("places")
    sparse = packed.select(
        *keys,
        "start_ts",
        positions,
        *(F.col("points")[name].alias(name) for name in measures),
    )
    target = _to_dense_array(
        F.col("places"), F.col("values"), F.element_at("places", -1) + 1, fill
    )
    series = to_long(sparse, [*keys, "start_ts", "places"], measures, "values")
    return series.select(*keys, "start_ts", "measure", target.alias("target"))


def _join_shared_points(
    time_ranges: DataFrame, keys: Sequence[str], table: DataFrame, freq: timedelta
) -> DataFrame:
    """Collect each key's ``_points`` from the chunks of an unkeyed table that overlap ``start_ts`` to ``end_ts``.

    The table is grouped into fixed, epoch-aligned chunks, and each time range joins only the non-empty ones.
    """
    chunk_duration = _SHARED_CHUNK_SIZE * freq
    points = _collect_sorted_by_time(
        "ts", [column for column in table.columns if column != "ts"]
    ).alias("_points")
    chunks = table.groupBy(since_epoch("ts", chunk_duration).alias("_chunk")).agg(
        points
    )
    chunk_ids = F.explode(
        F.sequence(
            since_epoch("start_ts", chunk_duration),
            since_epoch("end_ts", chunk_duration),
        )
    ).alias("_chunk")
    matched = lookup_join(
        time_ranges.select(*keys, chunk_ids), chunks, ["_chunk"], keys
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("_chunk", "_points")))[
        "_points"
    ]
    return matched.groupBy(*keys).agg(F.flatten(sorted_chunks).alias("_points"))


def join_covariates(
    records: DataFrame,
    keys: Sequence[str],
    freq: timedelta,
    horizon: int,
    categories: DataFrame | None = None,
    *feature_tables: DataFrame,
    fill: float | None = None,
) -> DataFrame:
    """Add ``cat`` and ``dynamic_feat`` to records by joining covariate tables.

    ``categories`` has the keys and ``cat``. Each feature table has one row per key and ``ts``, or per ``ts`` alone
    if it is shared by all series. Each remaining column becomes a feature series from the record's start through
    ``horizon`` steps past its end, with ``fill`` for missing values. Missing steps are never materialised as rows.
    """
    length = series_length() + horizon
    time_ranges = records.select(
        *keys, "start_ts", shift("start_ts", length, freq).alias("end_ts")
    )

    def get_position(point: Column) -> Column:
        return integer_divide(point["_micros"] - F.col("_start"), freq // MICROSECOND)

    def is_on_grid(point: Column) -> Column:
        return (
            (point["_micros"] - F.col("_start")) % (freq // MICROSECOND) == 0
        ) & get_position(point).between(0, length - 1)

    if categories is not None:
        records = records.join(categories.select(*keys, "cat"), list(keys), "left")
    if not feature_tables:
        return records
    records = with_column_computed_once(
        records, "_start", since_epoch("start_ts", MICROSECOND)
    )
    feature_arrays, temp_cols = [], ["_start"]
    for index, table in enumerate(feature_tables):
        feature_cols = [
            column for column in table.columns if column not in (*keys, "ts")
        ]
        if join_keys := [key for key in keys if key in table.columns]:
            sparse = table.groupBy(*join_keys).agg(
                _collect_sorted_by_time("ts", feature_cols).alias("_points")
            )
        else:
            sparse = _join_shared_points(time_ranges, keys, table, freq)
        points_col, positions_col = f"_points{index}", f"_places{index}"
        records = records.join(sparse, join_keys or list(keys), "left")
        records = with_column_computed_once(
            records, points_col, F.coalesce(F.filter("_points", is_on_grid), F.array())
        ).drop("_points")
        records = with_column_computed_once(
            records, positions_col, F.transform(points_col, get_position)
        )
        feature_arrays += [
            _to_dense_array(F.col(positions_col), F.col(points_col)[name], length, fill)
            for name in feature_cols
        ]
        temp_cols += [points_col, positions_col]
    return records.withColumn("dynamic_feat", F.array(*feature_arrays)).drop(*temp_cols)


def unpack_series(
    records: DataFrame, freq: timedelta, lags: Mapping[str, int] | None = None
) -> DataFrame:
    """Explode records to one row per point, with ``position``, ``length``, ``ts``, ``value`` and a column per lag."""
    position = F.col("position")
    points = records.select("*", F.posexplode("target").alias("position", "value"))
    columns = {
        "length": series_length(),
        "ts": shift("start_ts", position, freq),
        "value": finite("value"),
    }
    lag_cols = {
        name: value_at(position - steps) for name, steps in (lags or {}).items()
    }
    return points.withColumns(columns | lag_cols).drop("target")


def truncate_targets(records: DataFrame, length: Column) -> DataFrame:
    """Keep the first ``length`` values of each target. Feature series are known in advance and are not truncated."""
    return records.withColumn("target", slice_from("target", 0, length))


def split_holdout(records: DataFrame, train_length: Column, horizon: int) -> DataFrame:
    """Truncate each target to ``train_length`` and hold out up to ``horizon`` subsequent values as ``actuals``."""
    return truncate_targets(
        records.withColumn("actuals", slice_from("target", train_length, horizon)),
        train_length,
    )


def split_by_horizon(records: DataFrame, horizon: int, periods: int = 6) -> DataFrame:
    """Return a full-length 'test' record per series, plus a truncated 'train' record unless it would be empty."""
    splits = records.withColumn("split", F.explode(F.lit(["train", "test"])))
    is_test = F.col("split") == "test"
    train_length = horizon_training_length(series_length(), horizon, periods)
    valid_splits = splits.filter(is_test | (train_length > 0))
    return truncate_targets(
        valid_splits, F.when(is_test, series_length()).otherwise(train_length)
    )


def rolling_origins(
    records: DataFrame, freq: timedelta, context: int, horizon: int, periods: int
) -> DataFrame:
    """Generate a backtest window at the end of each series' training period and every ``horizon`` steps after it.

    Replaces the series with ``origin``, the ``context`` values up to it (0 if missing) and the ``actuals`` after it.
    """
    train_length = horizon_training_length(series_length(), horizon, periods)
    cutoff = F.col("_seen")
    cutoffs = F.explode(F.sequence(train_length, series_length(), F.lit(horizon)))
    backtest_cols = {
        "origin": shift("start_ts", cutoff - 1, freq),
        "context": fill_non_finite(slice_before("target", cutoff, context), 0.0),
        "actuals": fill_non_finite(slice_from("target", cutoff, horizon)),
    }
    backtest_df = (
        records.filter(train_length > 0)
        .withColumn("_seen", cutoffs)
        .withColumns(backtest_cols)
    )
    return backtest_df.drop("_seen", "start_ts", "target", "dynamic_feat")


def future_index(
    records: DataFrame, keys: Sequence[str], freq: timedelta, horizon: int
) -> DataFrame:
    """Generate the next ``horizon`` timestamps of each non-empty series, as ``step``, ``origin`` and ``ts``."""
    origins = records.filter(series_length() > 0).select(
        *keys, last_timestamp(freq).alias("origin")
    )
    steps = origins.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        *keys, "step", "origin", shift("origin", "step", freq).alias("ts")
    )


def unpack_with_features(
    records: DataFrame, keys: Sequence[str], freq: timedelta, horizon: int = 0
) -> DataFrame:
    """Explode records to one row per historical or ``future`` step, with ``ts``, ``value``, ``cat``, ``features``."""
    # Build the point structs before exploding so that the full series is not copied into every row.
    point_structs = F.transform(
        index_range(series_length() + horizon),
        lambda i: F.struct(
            value_at(i).alias("value"), features_at(i).alias("features")
        ),
    )
    points = records.withColumn("length", series_length()).select(
        *keys,
        "start_ts",
        "cat",
        "length",
        F.posexplode(point_structs).alias("position", "point"),
    )
    return points.select(
        *keys,
        shift("start_ts", "position", freq).alias("ts"),
        (F.col("position") >= F.col("length")).alias("future"),
        "point.value",
        "cat",
        "point.features",
    )


def short_features(records: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Find series with a feature that does not cover the horizon, and report ``shortest`` and ``needed`` lengths."""
    feature_lengths = F.transform(
        "dynamic_feat", lambda feature: F.coalesce(F.array_size(feature), F.lit(0))
    )
    required_length = series_length() + horizon
    report = records.select(
        *keys,
        F.array_min(feature_lengths).alias("shortest"),
        required_length.alias("needed"),
    )
    return report.filter(F.col("shortest") < F.col("needed"))


def sliding_examples(
    records: DataFrame,
    keys: Sequence[str],
    freq: timedelta,
    window_size: int,
    horizon: int,
) -> DataFrame:
    """Generate sliding windows of ``window_size`` ``inputs``, each with the ``target`` ``horizon`` steps ahead."""
    target_offset = window_size + horizon - 1
    cleaned = records.withColumn("target", fill_non_finite("target"))
    examples = cleaned.withColumn(
        "example_no", F.explode(index_range(series_length() - target_offset))
    )
    window_start = F.col("example_no")
    return examples.select(
        *keys,
        "example_no",
        slice_from("target", window_start, window_size).alias("inputs"),
        F.get("target", window_start + target_offset).alias("target"),
        shift("start_ts", window_start + target_offset, freq).alias("target_ts"),
    )


def context_windows(
    origins: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    freq: timedelta,
    length: int,
) -> DataFrame:
    """Add ``context``, the last ``length`` values at or before each ``origin``, and ``context_start``."""
    series = records.select(*keys, "start_ts", "target")
    joined = salted_join(
        origins, series, keys, detect_hot_keys(origins, keys), ["origin"], "left"
    )
    elapsed_steps = F.least(
        periods_between("start_ts", "origin", freq) + 1, series_length()
    )
    joined = joined.withColumn(
        "_known",
        F.when(F.col("origin") >= F.col("start_ts"), elapsed_steps).otherwise(0),
    )
    cutoff = F.col("_known")
    context_start = shift("start_ts", F.greatest(cutoff - length, F.lit(0)), freq)
    return joined.select(
        *origins.columns,
        F.when(cutoff > 0, context_start).alias("context_start"),
        F.coalesce(
            fill_non_finite(slice_before("target", cutoff, length)), F.array()
        ).alias("context"),
    )


def with_actuals(
    df: DataFrame, records: DataFrame, keys: Sequence[str], freq: timedelta
) -> DataFrame:
    """Add ``actual``: the series value at each row's ``ts``, or NULL if there is no exact match.

    Records are split into fixed time chunks, and each row joins the chunk containing its timestamp. Values
    are shuffled as compact arrays, and a series with many forecasts is spread across tasks to avoid skew.
    """
    step_micros = freq // MICROSECOND

    def get_chunk_columns(time_col: str) -> dict[str, Column]:
        micros = since_epoch(time_col, MICROSECOND)
        offset = integer_divide(
            F.pmod(micros, step_micros * _LOOKUP_CHUNK_SIZE), step_micros
        )
        return {"_slot": offset, "_chunk": micros - offset * step_micros}

    offset = F.col("_slot")
    chunk_start = F.col("_first")
    indexed = records.filter(series_length() > 0).withColumns(
        get_chunk_columns("start_ts")
    )
    exploded = indexed.withColumn(
        "_first",
        F.explode(F.sequence(-offset, series_length() - 1, F.lit(_LOOKUP_CHUNK_SIZE))),
    )
    leading_gap = F.greatest(-chunk_start, F.lit(0))
    chunks = exploded.select(
        *keys,
        (F.col("_chunk") + (offset + chunk_start) * step_micros).alias("_chunk"),
        leading_gap.alias("_lead_in"),
        slice_from(
            "target", chunk_start + leading_gap, _LOOKUP_CHUNK_SIZE - leading_gap
        ).alias("_values"),
    )
    joined = df.withColumns(get_chunk_columns("ts")).join(
        chunks, [*keys, "_chunk"], "left"
    )
    actual = finite(F.get("_values", (offset - F.col("_lead_in")).cast("int")))
    return joined.select(*df.columns, actual.alias("actual"))
