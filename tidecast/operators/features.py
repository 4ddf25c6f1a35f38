"""Lag, difference and window features for panel data: tables with one row per series and timestamp."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidecast.operators.ordered import SeriesOrder, with_lookback_columns
from tidecast.operators.prepare import fill_constant


def with_lags(
    df: DataFrame, series: SeriesOrder, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add lag columns specified as ``name: (source column, row offset)``. Lags before the series start are NULL."""
    max_lag = max(offset for _, offset in lags.values())

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(column, offset).over(window) if offset else F.col(column)
            for name, (column, offset) in lags.items()
        }

    return with_lookback_columns(df, series, max_lag, build_lag_columns)


def lag_name(column: str, lag: int) -> str:
    """Return the name that ``lag_features`` uses for a lag column."""
    return f"{column}_lag{lag}"


def lag_features(
    df: DataFrame, series: SeriesOrder, columns: Sequence[str], look_back: int = 1
) -> DataFrame:
    """Add ``<column>_lag<i>`` for i from ``look_back`` down to 0. Missing values are zero-filled to keep every row."""
    if look_back < 0:
        raise ValueError(f"look_back must not be negative, but is {look_back}")
    lags = {
        lag_name(column, lag): (column, lag)
        for lag in range(look_back, -1, -1)
        for column in columns
    }
    return fill_constant(with_lags(df, series, lags), list(lags))


def stack_lags(
    lagged: DataFrame, columns: Sequence[str], look_back: int = 1
) -> DataFrame:
    """Reshape ``lag_features`` for an RNN: ``x`` is (time, channel), oldest first, and ``y`` is the current step."""
    *past_steps, current_step = (
        F.array(*(lag_name(column, lag) for column in columns))
        for lag in range(look_back, -1, -1)
    )
    return lagged.withColumns({"x": F.array(*past_steps), "y": current_step})


def difference(
    df: DataFrame,
    series: SeriesOrder,
    columns: Sequence[str],
    missing: Literal["keep", "drop", "zero"] = "keep",
) -> DataFrame:
    """Add ``<column>_previous`` and ``<column>_change``. ``missing`` controls how undefined changes are handled."""
    if missing not in ("keep", "drop", "zero"):
        raise ValueError(f"missing must be 'keep', 'drop' or 'zero', not {missing!r}")
    lagged = with_lags(
        df, series, {f"{column}_previous": (column, 1) for column in columns}
    )
    changes = {
        f"{column}_change": F.col(column) - F.col(f"{column}_previous")
        for column in columns
    }
    result = lagged.withColumns(changes)
    if missing == "drop":
        return result.dropna(subset=list(changes))
    return fill_constant(result, list(changes)) if missing == "zero" else result


def undifference(
    df: DataFrame,
    series: SeriesOrder,
    level_column: str,
    change_column: str,
    output_column: str = "predicted",
    anchor: Literal["previous", "current", "stale"] = "previous",
) -> DataFrame:
    """Invert differencing by converting predicted changes back into levels.

    ``previous`` adds a row's change to the previous level and is the correctly aligned forecast. The other anchors
    reproduce two common misalignments, for comparison with results computed that way: ``current`` adds the change
    to the row's own level, which leaks the target, and ``stale`` takes that sum from the previous row.
    """
    lags_by_anchor = {"previous": (1, 0), "current": (0, 0), "stale": (1, 1)}
    if anchor not in lags_by_anchor:
        raise ValueError(
            f"anchor must be one of {sorted(lags_by_anchor)}, not {anchor!r}"
        )
    level_lag, change_lag = lags_by_anchor[anchor]
    lagged = with_lags(
        df,
        series,
        {"_level": (level_column, level_lag), "_change": (change_column, change_lag)},
    )
    return lagged.withColumn(output_column, F.col("_level") + F.col("_change")).drop(
        "_level", "_change"
    )


def with_calendar(df: DataFrame, time: str = "ts") -> DataFrame:
    """Add ``hour``, ``weekday`` (Monday is 0) and ``day_of_month``."""
    day = F.col(time).cast("date")
    return df.withColumns(
        {"hour": F.hour(time), "weekday": F.weekday(day), "day_of_month": F.day(day)}
    )


def sliding_windows(
    df: DataFrame, series: SeriesOrder, column: str, window: int, horizon: int
) -> DataFrame:
    """Add ``inputs``, the ``window`` values ending ``horizon`` rows earlier, and drop rows without a full window."""
    max_lag = window + horizon - 1

    def build_inputs(window_spec: WindowSpec) -> dict[str, Column]:
        # collect_list skips NULLs, so wrap each value in a struct to preserve them.
        wrapped_values = F.collect_list(F.struct(column)).over(
            window_spec.rowsBetween(-max_lag, -horizon)
        )
        return {"inputs": wrapped_values[column]}

    return with_lookback_columns(df, series, max_lag, build_inputs).filter(
        F.array_size("inputs") == window
    )
