"""Order-dependent operations on series of any length.

A standard window processes each key in a single task. Series too long for that are range-partitioned into
consecutive blocks. Each block is windowed independently and gets the state it needs from preceding blocks
(a total, a last value, a few rows) through a summary whose size is proportional to the number of partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.operators.skew import detect_hot_keys, salted_join
from tidecast.session import checkpoint_to_shared_folder, shuffle_partitions

_BLOCK_COLUMN = "_block"
_BLOCK_COPY = "_piece"
_BLOCK_PREFIX = "_carried"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True, eq=False)
class SeriesOrder:
    """Partitioning and ordering of series: ``keys`` identify a series and ``order`` must sort it without ties.

    ``hot`` is a predicate for the hot keys, whose series must be split into blocks. Use ``measured`` to detect
    them, or omit it when every series is known to be short. Without keys the table is one series and is always split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: Column | None = None

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SeriesOrder":
        """Detect hot keys from row counts in ``df``, which may be a cheaper DataFrame upstream of the one to order."""
        return cls(keys, order, detect_hot_keys(df, keys) if keys else None)

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


class RunningAggregate(NamedTuple):
    """Functions to aggregate a window frame, aggregate a whole block, and merge in the result of preceding blocks."""

    over_frame: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    continued: Callable[[Column, Column], Column]


SUM = RunningAggregate(
    F.sum,
    lambda value, _: F.sum(value),
    lambda prefix, local: F.coalesce(prefix + local, prefix, local),
)
MIN = RunningAggregate(F.min, lambda value, _: F.min(value), F.least)
MAX = RunningAggregate(F.max, lambda value, _: F.max(value), F.greatest)
LAST_NON_NULL = RunningAggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda value, order: F.max_by(value, F.when(value.isNotNull(), order)),
    lambda prefix, local: F.coalesce(local, prefix),
)


def _apply_by_series_length(
    df: DataFrame,
    series: SeriesOrder,
    transform_series: Callable[[DataFrame], DataFrame],
    transform_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_series`` to short series; split long ones into blocks and apply ``transform_blocks``."""
    if series.keys and series.hot is None:
        return transform_series(df)
    hot_df = df.filter(series.hot) if series.keys else df
    partitioned = hot_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *series.keys, *series.order
    )
    # Range boundaries are sampled, so checkpoint the block IDs to keep them consistent across both reads.
    result = transform_blocks(
        checkpoint_to_shared_folder(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
    ).drop(_BLOCK_COLUMN)
    return (
        transform_series(df.filter(~series.hot)).unionByName(result)
        if series.keys
        else result
    )


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    return blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), _BLOCK_COLUMN
    )


def with_running_aggregates(
    df: DataFrame,
    series: SeriesOrder,
    aggregates: Mapping[str, tuple[RunningAggregate, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates, given as ``name: (aggregate, value)``, including the current row if ``inclusive``."""
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(*frame)
        return {
            name: agg.over_frame(value).over(running_window)
            for name, (agg, value) in aggregates.items()
        }

    def transform_blocks(blocks: DataFrame) -> DataFrame:
        sort_key = F.struct(*series.order)
        block_key = F.struct(*series.keys, _BLOCK_COLUMN)
        summaries = blocks.groupBy(*series.keys, _BLOCK_COLUMN).agg(
            *(
                agg.over_block(value, sort_key).alias(name)
                for name, (agg, value) in aggregates.items()
            )
        )
        preceding = (
            Window.partitionBy(*series.keys)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = (
            agg.over_frame(F.col(name)).over(preceding).alias(name)
            for name, (agg, _) in aggregates.items()
        )
        # Safe to broadcast: one row per block plus one per long series, at most twice the number of partitions.
        prefixes = F.broadcast(
            summaries.select(
                block_key.alias(_BLOCK_COPY),
                F.struct(*prefix_cols).alias(_BLOCK_PREFIX),
            )
        )
        joined = (
            _repartition_by_block(blocks)
            .withColumn(_BLOCK_COPY, block_key)
            .join(prefixes, _BLOCK_COPY)
        )
        local = aggregate_over(series.window(_BLOCK_COLUMN))
        results = {
            name: aggregates[name][0].continued(F.col(_BLOCK_PREFIX)[name], local[name])
            for name in aggregates
        }
        return joined.withColumns(results).drop(_BLOCK_COPY, _BLOCK_PREFIX)

    return _apply_by_series_length(
        df,
        series,
        lambda short_df: short_df.withColumns(aggregate_over(series.window())),
        transform_blocks,
    )


def with_lookback_columns(
    df: DataFrame,
    series: SeriesOrder,
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns returned by ``columns(window)``, which may read at most ``lookback`` preceding rows."""

    def transform_blocks(blocks: DataFrame) -> DataFrame:
        descending_window = Window.partitionBy(*series.keys, _BLOCK_COLUMN).orderBy(
            *map(F.desc, series.order)
        )
        ranked = blocks.withColumn("_age", F.row_number().over(descending_window))
        block_tails = ranked.filter(F.col("_age") <= lookback).drop("_age")
        target_blocks = F.collect_set(_BLOCK_COLUMN).over(
            series.window().rowsBetween(0, lookback)
        )
        overlap = block_tails.withColumn(
            "_borrowers", F.array_remove(target_blocks, F.col(_BLOCK_COLUMN))
        )
        overlap = overlap.withColumn(_BLOCK_COLUMN, F.explode("_borrowers")).drop(
            "_borrowers"
        )
        padded = blocks.unionByName(
            overlap.withColumn(_IS_OVERLAP, F.lit(True)), allowMissingColumns=True
        )
        windowed = _repartition_by_block(padded).withColumns(
            columns(series.window(_BLOCK_COLUMN))
        )
        return windowed.filter(F.isnull(_IS_OVERLAP)).drop(_IS_OVERLAP)

    return _apply_by_series_length(
        df,
        series,
        lambda short_df: short_df.withColumns(columns(series.window())),
        transform_blocks,
    )


def with_position(
    df: DataFrame, series: SeriesOrder, output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row number within each series."""
    return with_running_aggregates(
        df, series, {output_col: (SUM, F.lit(1))}
    ).withColumn(output_col, F.col(output_col) - 1)


def with_length(
    df: DataFrame, series: SeriesOrder, output_col: str = "length"
) -> DataFrame:
    """Add a column with the row count of each series."""
    if not series.keys:
        return df.withColumn(output_col, F.lit(df.count()).cast("bigint"))
    if series.hot is None:
        # Use the same ordering as the series' other windows so that Spark evaluates them together.
        unbounded_window = series.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn(output_col, F.count("*").over(unbounded_window))
    lengths = df.groupBy(*series.keys).agg(F.count("*").alias(output_col))
    return salted_join(df, lengths, series.keys, series.hot, series.order)


def forward_fill(
    df: DataFrame, series: SeriesOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace NULLs with the previous non-NULL value in the series. Leading NULLs are not filled."""
    return with_running_aggregates(
        df, series, {column: (LAST_NON_NULL, F.col(column)) for column in columns}
    )


def first_n_per_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of each series, with a one-based ``rank``.

    Spark applies the limit in each task before the shuffle, so long series do not need to be split into blocks.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(SeriesOrder(keys, order).window())
    )
    return ranked.filter(F.col("rank") <= n)
