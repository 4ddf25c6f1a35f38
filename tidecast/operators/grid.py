"""Resampling of irregular observations onto a regular, gap-free time grid.

Rows are aggregated into time buckets before any grouping by series. This bounds the length of a series by
its time span divided by the frequency, regardless of how many input rows its key has.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.timestamps import EPOCH, bucket_start, periods_between, shift
from tidecast.limits import GRID_ROWS_PER_TASK
from tidecast.operators.ordered import SeriesOrder, with_lookback_columns
from tidecast.operators.prepare import fill_constant
from tidecast.session import shuffle_partitions

_RANGE_CHUNK = 4096


def explode_range(
    df: DataFrame, index_column: str, count: Column, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count`` times (at least 1) with a 0-based index, without building one huge array.

    With ``spread``, chunks of the range are repartitioned first so that a long range does not skew a single task.
    """
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_RANGE_CHUNK)))
    )
    if spread:
        chunks = chunks.repartition(shuffle_partitions(df.sparkSession))
    chunk_end = F.least(F.col("_first") + _RANGE_CHUNK, count) - 1
    return chunks.withColumn(
        index_column, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")


def estimate_grid_partitions(
    df: DataFrame, keys: Sequence[str], max_buckets: int
) -> int:
    """Estimate the partition count for series of up to ``max_buckets`` buckets, given ``limits.GRID_ROWS_PER_TASK``.

    Gap filling multiplies rows after the shuffle, so adaptive query execution cannot account for it. Series are
    counted in ``df``, which may be an upstream DataFrame that is cheaper to scan than the one being resampled.
    """
    n_series = df.select(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(
        -(-n_series * max_buckets // (cores * GRID_ROWS_PER_TASK.of(df.sparkSession))),
        1,
    )


def aggregate_buckets(
    df: DataFrame,
    keys: Sequence[str],
    freq: timedelta,
    aggregates: Mapping[str, Column],
    time: str = "ts",
    origin: datetime = EPOCH,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key and non-empty bucket. Buckets are left-closed and labelled by their start.

    When nearly every row is in its own bucket, map-side aggregation would hold a whole input split in memory. Set
    ``tasks`` to repartition into that many partitions before aggregating.
    """
    bucketed = df.withColumn(time, bucket_start(time, freq, origin))
    if tasks:
        bucketed = bucketed.repartition(tasks, *keys, time)
    return bucketed.groupBy(*keys, time).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def fill_gaps(
    buckets: DataFrame, series: SeriesOrder, freq: timedelta, bounded: bool = False
) -> DataFrame:
    """Add a row of NULLs for every missing bucket between the first and last bucket of each series.

    One outlier date can create a gap of millions of buckets, so gaps are filled in chunks across all tasks. Set
    ``bounded`` when the keys limit a series' time span (e.g. a date key); the rows then stay partitioned by key.
    """
    (time,) = series.order
    lagged = with_lookback_columns(
        buckets, series, 1, lambda window: {"_previous": F.lag(time).over(window)}
    )
    lagged = lagged.withColumn(
        "_periods", F.coalesce(periods_between("_previous", time, freq), F.lit(1))
    )
    offset = F.col("_back")
    is_observed = offset == 0
    value_columns = [
        column for column in buckets.columns if column not in (*series.keys, time)
    ]
    return explode_range(lagged, "_back", F.col("_periods"), spread=not bounded).select(
        *series.keys,
        shift(time, -offset, freq).alias(time),
        *(F.when(is_observed, F.col(column)).alias(column) for column in value_columns),
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    freq: timedelta,
    aggregates: Mapping[str, Column],
    time: str = "ts",
    origin: datetime = EPOCH,
    bounded: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate each series onto a grid from its first to its last bucket. ``n_obs`` is the row count per bucket.

    If given, ``tasks`` sets the partition count for a ``bounded`` grid and any window over its series; see
    ``estimate_grid_partitions``.
    """
    buckets = aggregate_buckets(
        df, keys, freq, {"n_obs": F.count("*"), **aggregates}, time, origin, tasks
    )
    if bounded and tasks:
        buckets = buckets.repartition(tasks, *keys)
    return fill_constant(
        fill_gaps(buckets, SeriesOrder(keys, [time]), freq, bounded), ["n_obs"]
    )


def resample_sum(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    freq: timedelta,
    time: str = "ts",
    origin: datetime = EPOCH,
    bounded: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Resample by summing each bucket. Buckets with no values are filled with 0."""
    sums = {column: F.sum(column) for column in columns}
    return fill_constant(
        resample(df, keys, freq, sums, time, origin, bounded, tasks), columns
    )


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    freq: timedelta,
    time: str = "ts",
    origin: datetime = EPOCH,
    bounded: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Resample by averaging each bucket. Buckets with no values stay NULL."""
    return resample(
        df,
        keys,
        freq,
        {column: F.avg(column) for column in columns},
        time,
        origin,
        bounded,
        tasks,
    )
