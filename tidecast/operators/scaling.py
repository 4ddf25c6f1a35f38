"""Min-max scaling per series, fitted on training rows only.

The fitted statistics are kept in a separate table, with ``<column>_min`` and ``<column>_range`` per series, so
they can be stored alongside a model and used later to convert predictions back to their original units.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.values import ColumnOrName, as_column

Bounds = tuple[float, float]
SYMMETRIC_BOUNDS: Bounds = (-1.0, 1.0)


def _range_statistics(
    column: str, low: Column, high: Column, least_range: float = 0.0
) -> list[Column]:
    low = low.cast("double")
    high = high.cast("double")
    is_constant = (high == low) | (high - low < least_range)
    return [
        low.alias(f"{column}_min"),
        F.when(is_constant, 1.0).otherwise(high - low).alias(f"{column}_range"),
    ]


def range_column_names(columns: Sequence[str]) -> list[str]:
    """Return the ``<column>_min`` and ``<column>_range`` names for each column."""
    return [
        f"{column}_{statistic}" for column in columns for statistic in ("min", "range")
    ]


def minmax_fit(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    train_filter: Column,
    least_range: float = 0.0,
) -> DataFrame:
    """Compute each column's minimum and range per series over the rows matching ``train_filter``.

    A range that is zero or below ``least_range`` is replaced with 1.
    """
    statistics = (
        stat
        for column in columns
        for stat in _range_statistics(column, F.min(column), F.max(column), least_range)
    )
    return df.filter(train_filter).groupBy(*keys).agg(*statistics)


def minmax_fit_scale(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    train_filter: Column,
    bounds: Bounds = SYMMETRIC_BOUNDS,
    least_range: float = 0.0,
) -> DataFrame:
    """Combine ``minmax_fit`` and ``minmax_scale`` in one window, for short series already partitioned by key.

    A range below ``least_range`` is treated as rounding noise and replaced with 1.
    """
    window = Window.partitionBy(*keys)
    statistics = []
    for column in columns:
        train_value = F.when(train_filter, F.col(column))
        statistics += _range_statistics(
            column,
            F.min(train_value).over(window),
            F.max(train_value).over(window),
            least_range,
        )
    return df.select("*", *statistics).withColumns(
        {f"{column}_scaled": scaled(column, bounds) for column in columns}
    )


def scaled(column: str, bounds: Bounds = SYMMETRIC_BOUNDS) -> Column:
    """Scale ``column`` to ``bounds`` without clipping. Requires its ``_min`` and ``_range`` columns."""
    low, high = bounds
    return (high - low) * (F.col(column) - F.col(f"{column}_min")) / F.col(
        f"{column}_range"
    ) + low


def unscale_value(
    value: ColumnOrName, column: str, bounds: Bounds = SYMMETRIC_BOUNDS
) -> Column:
    """Convert a scaled value back to the units of ``column``. Requires its ``_min`` and ``_range`` columns."""
    low, high = bounds
    return (as_column(value) - low) * F.col(f"{column}_range") / (high - low) + F.col(
        f"{column}_min"
    )


def minmax_scale(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    bounds: Bounds = SYMMETRIC_BOUNDS,
) -> DataFrame:
    """Join the fitted statistics and add ``<column>_scaled``, which is NULL for series without statistics."""
    joined = df.join(stats_df, list(keys), "left")
    return joined.withColumns(
        {f"{column}_scaled": scaled(column, bounds) for column in columns}
    )


def minmax_inverse(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    bounds: Bounds = SYMMETRIC_BOUNDS,
) -> DataFrame:
    """Unscale columns in place; ``columns`` maps each to the fitted column whose statistics apply."""
    stats_cols = range_column_names(sorted(set(columns.values())))
    joined = df.drop(*stats_cols).join(
        stats_df.select(*keys, *stats_cols), list(keys), "left"
    )
    unscaled_cols = {
        name: unscale_value(name, fitted_col, bounds)
        for name, fitted_col in columns.items()
    }
    return joined.withColumns(unscaled_cols).select(*df.columns)
