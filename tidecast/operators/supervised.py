"""Frame a series as a supervised learning problem: predict each first difference from the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.features import with_lags
from tidecast.operators.ordered import SeriesOrder
from tidecast.operators.splits import split_by_fraction, with_position_and_length

TRAIN_FRACTION = 0.7
_MIN_SERIES_LENGTH = 3


def build_differenced_examples(
    grid: DataFrame,
    series_order: SeriesOrder,
    column: str,
    train: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``, the first difference ``y`` and its lag ``x``, dropping the first point of each series.

    The first ``x`` is 0. Split sizes are based on the series length before differencing. Series that are
    too short to provide both a training and a test example are excluded.
    """
    lagged_df = with_lags(
        with_position_and_length(grid, series_order),
        series_order,
        {"_last": (column, 1), "_before": (column, 2)},
    )
    valid_df = lagged_df.filter(
        (F.col("length") >= _MIN_SERIES_LENGTH) & (F.col("position") > 0)
    )
    differences = {
        "x": F.coalesce(F.col("_last") - F.col("_before"), F.lit(0)),
        "y": F.col(column) - F.col("_last"),
    }
    return (
        split_by_fraction(valid_df, train)
        .withColumns(differences)
        .drop("_last", "_before")
    )
