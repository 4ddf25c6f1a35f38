"""One-step-ahead forecasting pipeline for an event log, using only built-in Spark expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.timestamps import HOUR
from tidecast.models.linear import fit_line
from tidecast.operators.features import undifference
from tidecast.operators.grid import resample_sum
from tidecast.operators.metrics import point_errors
from tidecast.operators.ordered import SeriesOrder
from tidecast.operators.prepare import cast_measures, to_long
from tidecast.operators.scaling import minmax_fit, minmax_scale, unscale_value
from tidecast.operators.supervised import build_differenced_examples
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.tables import read_table

HOURLY_ORDER = SeriesOrder(["event_type"], ["ts"])
ANCHORS = ("previous", "current", "stale")


def _hourly_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SeriesOrder]:
    """Resample each event type to hourly totals and check for skew, as an outlier date can make a series very long."""
    events = read_table(spark, data_dir, "events").filter(F.isnotnull("event_type"))
    grid = checkpoint_to_shared_folder(
        resample_sum(
            cast_measures(events, ["value"]), HOURLY_ORDER.keys, ["value"], HOUR
        )
    )
    return grid, SeriesOrder.measured(grid, HOURLY_ORDER.keys, HOURLY_ORDER.order)


def _predict_changes(grid: DataFrame, series_order: SeriesOrder) -> DataFrame:
    """Add the ``fitted`` difference from one linear regression on all event types' scaled training differences."""
    examples = checkpoint_to_shared_folder(
        build_differenced_examples(grid, series_order, "value")
    )
    is_training = F.col("split") == "train"
    ranges = minmax_fit(examples, HOURLY_ORDER.keys, ["x", "y"], is_training)
    scaled_df = minmax_scale(examples, ranges, HOURLY_ORDER.keys, ["x", "y"])
    model = fit_line(scaled_df.filter(is_training), [], "x_scaled", "y_scaled").first()
    return scaled_df.withColumn(
        "fitted", unscale_value(F.col("x_scaled") * model.slope + model.intercept, "y")
    )


def hourly_event_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors per event type when forecasting the next hourly total from the last difference."""
    grid, series_order = _hourly_totals(spark, data_dir)
    predictions = undifference(
        _predict_changes(grid, series_order), series_order, "value", "fitted"
    )
    errors = point_errors(
        predictions.filter(F.col("split") == "test"),
        HOURLY_ORDER.keys,
        "value",
        bounded=series_order.hot is None,
    )
    return errors.select(
        "event_type", F.col("n_cases").alias("n_test"), "rmse", "nrmse", "mad", "nmad"
    )


def forecast_anchor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same forecast with each ``undifference`` anchor to show how much data leakage understates the error."""
    grid, series_order = _hourly_totals(spark, data_dir)
    predictions = _predict_changes(grid, series_order)
    for anchor in ANCHORS:
        predictions = undifference(
            predictions, series_order, "value", "fitted", anchor, anchor
        )
    cases = to_long(
        predictions.filter(F.col("split") == "test"),
        ["event_type", "value"],
        ANCHORS,
        "predicted",
    )
    errors = point_errors(
        cases, ["event_type", "measure"], "value", bounded=series_order.hot is None
    )
    return errors.withColumnsRenamed({"measure": "anchor", "n_cases": "n_test"})
