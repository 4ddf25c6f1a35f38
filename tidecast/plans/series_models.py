"""Jobs that forecast series records with linear models and pretrained recurrent models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.arrays import mean_abs, norm, slice_from
from tidecast.functions.timestamps import shift
from tidecast.models import stored_recurrent
from tidecast.models.linear import fit_line, forecast_recursively, summarize_examples
from tidecast.operators.metrics import prediction_interval_scores
from tidecast.operators.prepare import with_column_computed_once
from tidecast.operators.quantiles import BAND_LEVELS
from tidecast.operators.records import (
    last_timestamp,
    rolling_origins,
    series_length,
    unpack_series,
    value_at,
)
from tidecast.operators.splits import horizon_training_length
from tidecast.operators.supervised import TRAIN_FRACTION
from tidecast.plans.series import (
    STEPS_PER_DAY,
    FREQ,
    HOLDOUT_WEEKS,
    SERIES_KEYS,
    STEPS_PER_WEEK,
    read_series,
)
from tidecast.sources.model_store import model_table
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import open_workspace


def series_model_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an AR(1) model per series, save the models, and forecast one step ahead from the model table.

    Upserts into ``models`` by series, leaving the models of other series unchanged.
    """
    workspace = open_workspace(spark, output, "series_model_store")
    series = read_series(spark, data_dir)
    coefficients = fit_line(
        unpack_series(series, FREQ, {"previous": 1}), SERIES_KEYS, "previous", "value"
    )
    models = model_table(workspace / "models", "series_id bigint")
    models.add(
        coefficients.filter("x_varies").select(
            *SERIES_KEYS,
            F.lit("linear").alias("kind"),
            F.to_json(F.struct(F.lit(1).alias("window"), "n_pairs")).alias("settings"),
            F.array("slope", "intercept").alias("weights"),
        )
    )
    next_ts = shift("start_ts", series_length(), FREQ)
    last_value = value_at(series_length() - 1)
    forecast_inputs = series.select(
        *SERIES_KEYS, next_ts.alias("next_ts"), last_value.alias("last")
    )
    slope = F.col("weights")[0]
    intercept = F.col("weights")[1]
    return (
        models.read()
        .join(forecast_inputs, SERIES_KEYS)
        .select(
            *SERIES_KEYS,
            F.from_json("settings", "n_pairs bigint")["n_pairs"].alias("n_pairs"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            "next_ts",
            (intercept + slope * F.col("last")).alias("forecast"),
        )
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    window: int = STEPS_PER_DAY,
    horizon: int = STEPS_PER_WEEK,
    origins: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Backtest a global linear model from rolling weekly origins and score each series and origin.

    The model is fitted on data before the first origin, with each series divided by 1 plus its mean
    absolute value over that period. Forecasts are generated recursively over the horizon.
    """
    train_length = horizon_training_length(series_length(), horizon, origins)
    scale = F.col("scale")

    def normalize(values: Column) -> Column:
        return F.transform(values, lambda value: value / scale)

    eligible_series = read_series(spark, data_dir).filter(
        train_length > max(horizon, window)
    )
    series = with_column_computed_once(
        eligible_series, "scale", mean_abs(slice_from("target", 0, train_length)) + 1
    )
    series = series.filter(scale.isNotNull())
    train_df = series.select(
        F.lit(1).alias("width"),
        normalize(slice_from("target", 0, train_length)).alias("cells"),
    )
    model = summarize_examples(train_df, window, 1).solve()

    backtest_df = rolling_origins(series, FREQ, window, horizon, origins).withColumn(
        "context", normalize(F.col("context"))
    )
    errors = F.zip_with(
        "forecast", "actuals", lambda predicted, actual: predicted * scale - actual
    )
    n_scored = F.array_size("errors")
    return (
        forecast_recursively(backtest_df, model, horizon)
        .withColumn("errors", F.array_compact(errors))
        .select(
            *SERIES_KEYS,
            "origin",
            n_scored.cast("bigint").alias("n_scored"),
            F.try_divide(norm("errors"), F.sqrt(n_scored)).alias("rmse"),
            mean_abs("errors").alias("mae"),
        )
    )


def stored_lstm_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 30% of every series one step ahead with the stored ``step_lstm``."""
    model = stored_recurrent.load_step_model(
        read_table(spark, data_dir, "model_weights")
    )
    return stored_recurrent.forecast_one_step(
        read_series(spark, data_dir), SERIES_KEYS, FREQ, model, TRAIN_FRACTION
    )


def stored_lstm_sample_paths(
    spark: SparkSession, data_dir: str, num_samples: int = 100, seed: int = 0
) -> DataFrame:
    """Generate reproducible one-week sample paths for every non-empty series with the stored ``path_lstm``."""
    model = stored_recurrent.load_path_model(
        read_table(spark, data_dir, "model_weights")
    )
    contexts = (
        read_series(spark, data_dir, spread=True)
        .filter(series_length() > 0)
        .select(
            *SERIES_KEYS,
            last_timestamp(FREQ).alias("origin"),
            stored_recurrent.recent_context(STEPS_PER_WEEK).alias("context"),
        )
    )
    paths = stored_recurrent.sample_paths(
        contexts, [*SERIES_KEYS, "origin"], model, STEPS_PER_WEEK, num_samples, seed
    )
    return paths.select(
        *SERIES_KEYS, "sample_no", "origin", "first_mean", "first_deviation", "draws"
    )


def stored_lstm_backtest(
    spark: SparkSession, data_dir: str, num_samples: int = 100, seed: int = 0
) -> DataFrame:
    """Backtest the stored ``path_lstm`` from six weekly origins, scoring its median and 80% prediction interval.

    Uses the same origins as ``rolling_backtest``, so the two models can be compared per series and origin.
    """
    model = stored_recurrent.load_path_model(
        read_table(spark, data_dir, "model_weights")
    )
    train_length = horizon_training_length(
        series_length(), STEPS_PER_WEEK, HOLDOUT_WEEKS
    )
    forecast_keys = [*SERIES_KEYS, "origin"]
    series = read_series(spark, data_dir, spread=True).filter(
        train_length > STEPS_PER_WEEK
    )
    backtest_df = rolling_origins(
        series, FREQ, STEPS_PER_WEEK, STEPS_PER_WEEK, HOLDOUT_WEEKS
    )
    forecasts = stored_recurrent.forecast_quantiles(
        backtest_df,
        forecast_keys,
        model,
        STEPS_PER_WEEK,
        BAND_LEVELS,
        num_samples,
        seed,
    )
    steps = forecasts.select(
        *forecast_keys, "quantiles", F.posexplode("actuals").alias("position", "actual")
    )
    step_quantiles = slice_from(
        "quantiles", F.col("position") * len(BAND_LEVELS), len(BAND_LEVELS)
    )
    return prediction_interval_scores(
        steps.withColumn("quantiles", step_quantiles), forecast_keys, BAND_LEVELS
    )
