"""Jobs that process one-minute trade bars.

A bar is valid if its date and time parse; duplicates are not removed. Securities are identified by their
exact mnemonic, and per-security jobs drop bars with a null mnemonic.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.timestamps import DAY, HOUR, MINUTE, SECOND, shift
from tidecast.models.one_step import (
    OneStepSettings,
    apply_change_models,
    compare_look_backs,
    fit_change_models,
    forecast_changes,
    loss_history,
)
from tidecast.models.settings import parse_settings
from tidecast.operators.features import difference, lag_features, stack_lags
from tidecast.operators.grid import (
    aggregate_buckets,
    estimate_grid_partitions,
    resample_mean,
    resample_sum,
)
from tidecast.operators.metrics import point_errors
from tidecast.operators.ordered import SeriesOrder, forward_fill, first_n_per_series
from tidecast.operators.prepare import (
    fill_constant,
    filter_to_first_value,
    select_series,
    slice_time,
    with_column_computed_once,
)
from tidecast.operators.scaling import minmax_fit_scale, range_column_names
from tidecast.operators.skew import lookup_join
from tidecast.operators.splits import split_by_fraction, with_position_and_length
from tidecast.operators.supervised import TRAIN_FRACTION, build_differenced_examples
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.observations import bar_timestamp, read_bars, split_valid_bars
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import Location, open_workspace

SECURITY_DAY_KEYS = ["mnemonic", "trade_date"]
# An intraday minute series has at most 1,440 rows, regardless of the security's trading activity.
INTRADAY_ORDER = SeriesOrder(SECURITY_DAY_KEYS, ["ts"])

PRICE_AND_VOLUME = ["price", "volume"]
MARKET_WINDOW_START = timedelta(hours=13, minutes=30)
MARKET_WINDOW_MINUTES = 100
SECURITY_WINDOW = (timedelta(hours=13), timedelta(hours=15))


def _drop_null_mnemonics(bars: DataFrame) -> DataFrame:
    return bars.filter(F.isnotnull("mnemonic"))


def _time_of_day_between(start: timedelta, end: timedelta) -> Column:
    """Build an inclusive time-of-day filter. The redundant ``trade_time`` bounds enable predicate pushdown."""
    second_of_day = (F.hour("ts") * 60 + F.minute("ts")) * 60 + F.second("ts")
    in_hour_range = F.col("trade_time").between(
        f"{start // HOUR:02d}", f"{end // HOUR + 1:02d}"
    )
    return in_hour_range & second_of_day.between(start // SECOND, end // SECOND)


def keep_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bars whose trade date matches the first row of their file, and add a timestamp."""
    bars = filter_to_first_value(
        read_table(spark, data_dir, "trade_bars"), ["file_name"], "trade_date", "bar_id"
    )
    return bars.select(
        "bar_id", "file_name", "mnemonic", "trade_date", bar_timestamp().alias("ts")
    )


def select_series_slice(
    spark: SparkSession,
    data_dir: str,
    security: str = "QZX0",
    measures: Sequence[str] = ("start_price", "traded_volume"),
    start: datetime | None = datetime(2021, 3, 5, 13),
    end: datetime | None = datetime(2021, 3, 5, 15),
) -> DataFrame:
    """Return one security's bars in an inclusive time range. Pass None to leave either side unbounded."""
    start_date = (start or datetime.min).date()
    end_date = (end or datetime.max).date()
    bars = read_bars(spark, data_dir).filter(
        F.col("trade_date").between(str(start_date), str(end_date))
    )
    return slice_time(
        select_series(bars, {"mnemonic": security}, ["bar_id", "ts", *measures]),
        start,
        end,
    )


def first_bars_per_security(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the first ``n`` bars of each security."""
    first_bars = first_n_per_series(
        _drop_null_mnemonics(read_bars(spark, data_dir)),
        ["mnemonic"],
        ["ts", "bar_id"],
        n,
    )
    return first_bars.select(
        "mnemonic", "rank", "bar_id", "ts", "start_price", "traded_volume"
    )


def _market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``n_bars`` and ``volume`` per valid time. Grouping by the raw strings first reduces timestamp parsing."""
    grouped_bars = read_table(spark, data_dir, "trade_bars").groupBy(
        "trade_date", "trade_time"
    )
    totals = grouped_bars.agg(
        F.count("*").alias("n_bars"), F.sum("traded_volume").alias("volume")
    )
    return with_column_computed_once(totals, "ts", bar_timestamp()).filter(
        F.isnotnull("ts")
    )


def market_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide bar count and volume for every minute from the first bar to the last."""
    return resample_sum(
        _market_totals(spark, data_dir), [], ["n_bars", "volume"], MINUTE
    ).drop("n_obs")


def _estimate_grid_tasks(bars: DataFrame) -> int:
    """Estimate the partition count for the securities' daily minute grids. ``bars`` needs no ``ts`` column."""
    return estimate_grid_partitions(bars, SECURITY_DAY_KEYS, DAY // MINUTE)


def _build_filled_minute_grid(bars: DataFrame, num_partitions: int) -> DataFrame:
    """Resample to one-minute means per security and day, forward-filling ``price`` and zero-filling ``volume``."""
    renamed_bars = _drop_null_mnemonics(bars).withColumnsRenamed(
        {"start_price": "mean_price", "traded_volume": "mean_volume"}
    )
    grid = resample_mean(
        renamed_bars,
        SECURITY_DAY_KEYS,
        ["mean_price", "mean_volume"],
        MINUTE,
        bounded=True,
        tasks=num_partitions,
    )
    unfilled_grid = grid.withColumns(
        {"price": F.col("mean_price"), "volume": F.col("mean_volume")}
    )
    return fill_constant(
        forward_fill(unfilled_grid, INTRADAY_ORDER, ["price"]), ["volume"]
    )


def security_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each security's bars per minute, forward-filling prices and zero-filling volumes within each day."""
    num_partitions = _estimate_grid_tasks(read_table(spark, data_dir, "trade_bars"))
    grid = _build_filled_minute_grid(
        read_bars(spark, data_dir), num_partitions
    ).withColumnRenamed("n_obs", "n_bars")
    return grid.select(
        "mnemonic", "ts", "n_bars", "mean_price", "mean_volume", "price", "volume"
    )


def bar_lag_features(
    spark: SparkSession, data_dir: str, look_back: int = 1
) -> DataFrame:
    """Add price and volume lag features from each security's previous ``look_back`` bars."""
    column_mapping = {"start_price": "price", "traded_volume": "volume"}
    bars = _drop_null_mnemonics(read_bars(spark, data_dir)).select(
        "bar_id", "mnemonic", "ts", *column_mapping
    )
    raw_bars = _drop_null_mnemonics(read_table(spark, data_dir, "trade_bars"))
    series_order = SeriesOrder.measured(raw_bars, ["mnemonic"], ["ts", "bar_id"])
    return lag_features(
        bars.withColumnsRenamed(column_mapping),
        series_order,
        PRICE_AND_VOLUME,
        look_back,
    ).drop(*PRICE_AND_VOLUME)


def volume_supervised_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build min-max scaled pairs (``x``, ``y``) of consecutive one-minute volume changes per security and day.

    Writes ``examples`` and ``ranges``, the scaling parameters per security and day needed to unscale predictions.
    """
    workspace = open_workspace(spark, output, "volume_supervised_table")
    range_columns = range_column_names(["x", "y"])
    bars = _drop_null_mnemonics(read_bars(spark, data_dir))
    num_partitions = _estimate_grid_tasks(read_table(spark, data_dir, "trade_bars"))
    grid = resample_sum(
        bars,
        SECURITY_DAY_KEYS,
        ["traded_volume"],
        MINUTE,
        bounded=True,
        tasks=num_partitions,
    )
    pairs = build_differenced_examples(grid, INTRADAY_ORDER, "traded_volume")
    scaled_pairs = minmax_fit_scale(
        pairs, SECURITY_DAY_KEYS, ["x", "y"], F.col("split") == "train"
    )
    output_columns = ["mnemonic", "ts", "split", "x", "y", "x_scaled", "y_scaled"]
    examples = (workspace / "examples").store(
        scaled_pairs.select(*output_columns, "trade_date", "position", *range_columns)
    )
    (workspace / "ranges").store(
        examples.filter(F.col("position") == 1).select(
            *SECURITY_DAY_KEYS, *range_columns
        )
    )
    return examples.select(*output_columns)


def _security_changes(bars: DataFrame, min_minutes: int) -> DataFrame:
    """Build 13:00-15:00 minute series per security and day, split chronologically and differenced (0 if undefined)."""
    afternoon_bars = bars.filter(_time_of_day_between(*SECURITY_WINDOW))
    grid = _build_filled_minute_grid(
        afternoon_bars, _estimate_grid_tasks(afternoon_bars)
    )
    indexed_df = with_position_and_length(
        grid.select(*SECURITY_DAY_KEYS, "ts", *PRICE_AND_VOLUME), INTRADAY_ORDER
    )
    split_df = split_by_fraction(
        indexed_df.filter(F.col("length") >= min_minutes), TRAIN_FRACTION
    )
    return difference(split_df, INTRADAY_ORDER, PRICE_AND_VOLUME, missing="zero")


def price_volume_sequences(
    spark: SparkSession, data_dir: str, look_back: int = 3, min_minutes: int = 10
) -> DataFrame:
    """Convert the ``price_volume_forecast`` series into supervised examples with a longer look-back.

    ``x`` holds the price and volume changes of the previous ``look_back`` minutes, and ``y`` the current changes.
    """
    change_columns = [f"{measure}_change" for measure in PRICE_AND_VOLUME]
    changes = _security_changes(read_bars(spark, data_dir), min_minutes)
    examples = stack_lags(
        lag_features(changes, INTRADAY_ORDER, change_columns, look_back),
        change_columns,
        look_back,
    )
    return examples.select("mnemonic", "ts", "split", "x", "y")


def _write_report(
    predictions: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    workspace: Location,
) -> DataFrame:
    def build_measure_struct(measure: str) -> Column:
        actual = F.col(measure)
        predicted = F.col(f"{measure}_predicted")
        return F.struct(
            F.lit(measure).alias("measure"),
            actual.alias("actual"),
            predicted.alias("predicted"),
        )

    predictions = (workspace / "predictions").store(predictions)
    unpivoted_df = predictions.select(
        *keys, F.inline(F.array(*map(build_measure_struct, measures)))
    )
    (workspace / "errors").store(
        point_errors(unpivoted_df, [*keys, "measure"], bounded=True)
    )
    return predictions


def _save_models(models: DataFrame, keys: Sequence[str], workspace: Location) -> None:
    (workspace / "models").store(models.drop("train_loss", "validation_loss"))
    (workspace / "losses").store(loss_history(models, keys))


def _forecast_and_report(
    changes: DataFrame,
    series_order: SeriesOrder,
    measures: Sequence[str],
    settings: OneStepSettings,
    workspace: Location,
) -> DataFrame:
    predictions, models = forecast_changes(changes, series_order, measures, settings)
    _save_models(models, series_order.keys, workspace)
    return _write_report(predictions, series_order.keys, measures, workspace)


def market_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Forecast market volume one minute ahead, with one LSTM per day on the 100 minutes starting at 13:30.

    Writes ``invalid_bars``, ``models``, ``losses`` per day and epoch, ``predictions`` and ``errors`` per day.
    """
    settings = parse_settings(OneStepSettings(), hyperparameters)
    workspace = open_workspace(spark, output, "market_volume_forecast")
    _, invalid_bars = split_valid_bars(read_table(spark, data_dir, "trade_bars"))
    (workspace / "invalid_bars").store(invalid_bars)
    totals = _market_totals(spark, data_dir)
    minute_totals = checkpoint_to_shared_folder(
        aggregate_buckets(totals, ["trade_date"], MINUTE, {"volume": F.sum("volume")})
    )
    start_minute = MARKET_WINDOW_START // MINUTE
    minute_of_day = F.explode(
        F.sequence(F.lit(start_minute), F.lit(start_minute + MARKET_WINDOW_MINUTES - 1))
    )
    date_minutes = (
        minute_totals.select("trade_date")
        .distinct()
        .withColumn("minute", minute_of_day)
    )
    grid = date_minutes.select(
        "trade_date",
        shift(F.col("trade_date").cast("timestamp_ntz"), "minute", MINUTE).alias("ts"),
    )
    volumes = fill_constant(
        grid.join(minute_totals, ["trade_date", "ts"], "left"), ["volume"]
    )

    series_order = SeriesOrder(["trade_date"], ["ts"])
    split_df = split_by_fraction(
        with_position_and_length(volumes, series_order), TRAIN_FRACTION
    )
    changes = difference(split_df, series_order, ["volume"], missing="drop")
    return _forecast_and_report(
        changes, series_order, ["volume"], settings, workspace
    ).select(
        "ts",
        F.col("volume").alias("actual"),
        F.col("volume_previous").alias("previous"),
        F.col("volume_predicted").alias("predicted"),
    )


def price_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
    min_minutes: int = 10,
) -> DataFrame:
    """Forecast price and volume one minute ahead from 13:00 to 15:00, with one LSTM per security and day.

    Writes ``invalid_bars``, ``models``, ``losses`` per model and epoch, ``predictions`` and ``errors`` per measure.
    """
    settings = parse_settings(OneStepSettings(), hyperparameters)
    workspace = open_workspace(spark, output, "price_volume_forecast")
    changes = _security_changes(
        read_bars(spark, data_dir, workspace / "invalid_bars"), min_minutes
    )
    predictions = _forecast_and_report(
        changes, INTRADAY_ORDER, PRICE_AND_VOLUME, settings, workspace
    )
    prediction_columns = (
        F.col(f"{measure}_predicted").alias(f"predicted_{measure}")
        for measure in PRICE_AND_VOLUME
    )
    return predictions.select("mnemonic", "ts", *PRICE_AND_VOLUME, *prediction_columns)


def recurrent_look_back_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    look_backs: Sequence[int] = (1, 3, 6),
    units: int = 4,
    hyperparameters: Mapping[str, str] | None = None,
    min_minutes: int = 10,
) -> DataFrame:
    """Tune the look-back for each security and day by fitting one LSTM per candidate value.

    Uses the same series as ``price_volume_forecast``. Each trial reports its ``weights``, ``validation_loss`` and the
    RMSE of its predicted changes over the ``n_test`` held-out minutes, which affect neither training nor selection.
    ``best`` flags the lowest validation loss per series, with ties broken by the shortest look-back. Writes
    ``invalid_bars``, ``losses`` per trial and epoch, and the best ``models`` with their look-back and scaling.
    """
    settings = parse_settings(OneStepSettings(units=units), hyperparameters)
    workspace = open_workspace(spark, output, "recurrent_look_back_search")
    changes = _security_changes(
        read_bars(spark, data_dir, workspace / "invalid_bars"), min_minutes
    )
    trials = compare_look_backs(
        changes, INTRADAY_ORDER, PRICE_AND_VOLUME, look_backs, settings
    )
    rank_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy(
        "final_validation_loss", "look_back"
    )
    trials = checkpoint_to_shared_folder(
        trials.withColumn("best", F.row_number().over(rank_window) == 1)
    )
    (workspace / "losses").store(
        loss_history(trials, [*SECURITY_DAY_KEYS, "look_back"])
    )
    (workspace / "models").store(
        trials.filter("best").drop("train_loss", "validation_loss", "best")
    )
    return trials.select(
        "mnemonic",
        F.col("trade_date").cast("date"),
        "look_back",
        "n_test",
        F.col("weights").cast("array<double>"),
        F.col("final_validation_loss").alias("validation_loss"),
        "price_rmse",
        "volume_rmse",
        "best",
    )


def _score_changes(
    changes: DataFrame, model_location: Location, workspace: Location
) -> DataFrame:
    scored_df = apply_change_models(
        changes, INTRADAY_ORDER, ["mnemonic"], PRICE_AND_VOLUME, model_location.load()
    )
    predictions = _write_report(
        scored_df.filter(F.col("position") > 0),
        SECURITY_DAY_KEYS,
        PRICE_AND_VOLUME,
        workspace,
    )
    (workspace / "without_model").store(
        predictions.filter(~F.col("has_model")).select("mnemonic").distinct()
    )
    prediction_columns = (
        F.col(f"{measure}_predicted").alias(f"predicted_{measure}")
        for measure in PRICE_AND_VOLUME
    )
    return predictions.select(
        "mnemonic", "ts", *PRICE_AND_VOLUME, "has_model", *prediction_columns
    )


def score_bars(
    bars: DataFrame,
    model_location: Location,
    workspace: Location,
    min_minutes: int = 10,
) -> DataFrame:
    """Score new, validated bars with saved models, forecasting every afternoon minute except each day's first.

    Writes ``predictions``, ``errors`` per security, day and measure, and ``without_model`` (securities with no model).
    """
    return _score_changes(
        _security_changes(bars, min_minutes), model_location, workspace
    )


def saved_model_bar_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameters: Mapping[str, str] | None = None,
    look_back: int = 3,
    min_minutes: int = 10,
) -> DataFrame:
    """Train and save an LSTM per security on its earlier afternoons, then score the latest with the saved model.

    Writes ``invalid_bars``, ``models`` with their look-back and scaling, ``losses``, and the ``score_bars`` outputs.
    """
    settings = parse_settings(OneStepSettings(look_back=look_back), hyperparameters)
    workspace = open_workspace(spark, output, "saved_model_bar_scoring")
    changes = checkpoint_to_shared_folder(
        _security_changes(
            read_bars(spark, data_dir, workspace / "invalid_bars"), min_minutes
        )
    )
    latest_dates = changes.groupBy("mnemonic").agg(F.max("trade_date").alias("latest"))
    split_label = F.when(F.col("trade_date") == F.col("latest"), "test").otherwise(
        "train"
    )
    changes = (
        lookup_join(changes, latest_dates, ["mnemonic"], ["trade_date"])
        .withColumn("split", split_label)
        .drop("latest")
    )
    train_df, test_df = (
        changes.filter(F.col("split") == name) for name in ("train", "test")
    )
    models = fit_change_models(
        train_df, INTRADAY_ORDER, ["mnemonic"], PRICE_AND_VOLUME, settings
    )
    _save_models(checkpoint_to_shared_folder(models), ["mnemonic"], workspace)
    return _score_changes(test_df, workspace / "models", workspace)
