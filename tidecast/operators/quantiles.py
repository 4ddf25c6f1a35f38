"""Quantiles per group. Exact quantiles use linear interpolation at rank ``level * (n - 1)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.arrays import interpolate
from tidecast.limits import MAX_GROUP_VALUES
from tidecast.operators.ordered import SUM, SeriesOrder, with_running_aggregates
from tidecast.operators.skew import salted_join, split_oversized_groups
from tidecast.session import checkpoint_to_shared_folder

BAND_LEVELS = (0.1, 0.5, 0.9)
DECILES = tuple(percent / 100 for percent in range(10, 100, 10))


def expand_quantile_columns(df: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Replace the ``quantiles`` array with one column per level: ``p10``, ``p50`` and so on."""
    columns = {
        f"p{round(level * 100)}": F.col("quantiles")[i]
        for i, level in enumerate(levels)
    }
    return df.withColumns(columns).drop("quantiles")


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Drop missing values, then compute each group's count ``n`` and ``quantiles`` using map-side sketches."""
    sketch = F.percentile_approx(value_col, list(levels), round(1 / rank_error))
    return (
        df.dropna(subset=[value_col])
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), sketch.alias("quantiles"))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    extra_aggs: Sequence[Column] = (),
    bounded: bool = False,
) -> DataFrame:
    """Return one row per group with the ``quantiles`` array of its non-NULL values and any ``extra_aggs``.

    Spark's ``percentile`` holds a whole group in memory, so group sizes are checked first and oversized groups
    are ranked across tasks instead. Set ``bounded`` to skip the check when every group is known to be small.
    """
    small_df, large_df = (
        (df, None) if bounded else split_oversized_groups(df, keys, MAX_GROUP_VALUES)
    )
    result = small_df.groupBy(*keys).agg(
        F.percentile(value_col, list(levels)).alias("quantiles"), *extra_aggs
    )
    return (
        result
        if large_df is None
        else result.unionByName(
            rank_based_quantiles(large_df, keys, value_col, levels, extra_aggs)
        )
    )


def rank_based_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``exact_quantiles`` for groups of any size, using cumulative counts over the sorted distinct values."""
    counts = checkpoint_to_shared_folder(
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    series = SeriesOrder.measured(counts, keys, [value_col])
    group_sizes = counts.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    ranked = with_running_aggregates(counts, series, {"_up_to": (SUM, F.col("_count"))})
    ranked = salted_join(ranked, group_sizes, keys, series.hot, [value_col])

    def compute_quantile(level: float) -> Column:
        rank = (F.col("_size") - 1) * float(level)
        lower, upper = (
            F.min(F.when(F.col("_up_to") > round_fn(rank), F.col(value_col))).cast(
                "double"
            )
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, rank)

    quantiles = ranked.groupBy(*keys, "_size").agg(
        F.array(*map(compute_quantile, levels)).alias("quantiles")
    )
    groups = (
        df.groupBy(*keys).agg(*extra_aggs)
        if extra_aggs
        else df.select(*keys).distinct()
    )
    return groups.join(quantiles.drop("_size"), list(keys), "left")
