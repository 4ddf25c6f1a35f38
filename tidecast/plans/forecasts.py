"""Jobs that summarise and score the sampled forecasts logged by a forecasting service.

An evaluation case is a forecast step with finite draws and an actual value at exactly the same timestamp.
Overlapping forecasts are counted separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions import likelihoods
from tidecast.functions.values import is_whole, integer_divide
from tidecast.operators import paths, records
from tidecast.operators.metrics import (
    likelihood_score,
    point_errors,
    weighted_quantile_loss,
)
from tidecast.operators.quantiles import (
    BAND_LEVELS,
    DECILES,
    approximate_quantiles,
    expand_quantile_columns,
)
from tidecast.plans.series import (
    COUNT_CATEGORY,
    STEPS_PER_DAY,
    FREQ,
    SERIES_KEYS,
    SHARE_CATEGORY,
    STEPS_PER_WEEK,
    read_series,
)
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.tables import read_table

COVERAGE_TOLERANCE = 1e-9
MIN_DISPERSION = 0.001
SHARE_EPSILON = 0.000001


def _read_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_paths")


def _cases(steps: DataFrame, series: DataFrame) -> DataFrame:
    return records.with_actuals(steps, series, SERIES_KEYS, FREQ).filter(
        F.isnotnull("actual")
    )


def _quantile_cases(
    spark: SparkSession, data_dir: str, levels: Sequence[float]
) -> DataFrame:
    steps = paths.step_quantiles(
        _read_paths(spark, data_dir), SERIES_KEYS, FREQ, levels
    )
    return _cases(steps.filter(F.col("n_samples") > 0), read_series(spark, data_dir))


def _moment_cases(
    spark: SparkSession, data_dir: str, category: int | None = None
) -> DataFrame:
    sample_paths = _read_paths(spark, data_dir)
    series = read_series(spark, data_dir)
    if category is not None:
        series = series.filter(F.col("cat") == category)
    return _cases(paths.step_moments(sample_paths, SERIES_KEYS, FREQ), series)


def context_windows(
    spark: SparkSession, data_dir: str, context_length: int = STEPS_PER_WEEK
) -> DataFrame:
    """Return the most recent history known at each forecast's origin, one week by default."""
    origins = checkpoint_to_shared_folder(
        _read_paths(spark, data_dir).select(*SERIES_KEYS, "origin").distinct()
    )
    return records.context_windows(
        origins, read_series(spark, data_dir), SERIES_KEYS, FREQ, context_length
    )


def sample_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10%, 50% and 90% quantiles of each forecast step's draws."""
    steps = paths.step_quantiles(
        _read_paths(spark, data_dir), SERIES_KEYS, FREQ, BAND_LEVELS
    )
    nonempty_steps = steps.filter(F.col("n_samples") > 0).select(
        *SERIES_KEYS, "origin", "ts", "n_samples", "quantiles"
    )
    return expand_quantile_columns(nonempty_steps, BAND_LEVELS)


def range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each forecast's total over each full day and over its entire horizon."""
    return expand_quantile_columns(
        paths.span_quantiles(
            _read_paths(spark, data_dir), SERIES_KEYS, STEPS_PER_DAY, BAND_LEVELS
        ),
        BAND_LEVELS,
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, confidences: Sequence[float] = (60, 80, 95)
) -> DataFrame:
    """Compute each forecast step's median and central intervals. Confidence levels must be above 50 and below 100."""
    levels = paths.interval_levels(confidences)
    steps = paths.step_quantiles(
        _read_paths(spark, data_dir), SERIES_KEYS, FREQ, levels
    )
    intervals = paths.unpack_intervals(steps, confidences)
    return intervals.select(
        *SERIES_KEYS, "origin", "ts", "confidence", "lower", "median", "upper"
    )


def forecast_beside_actuals(
    spark: SparkSession, data_dir: str, history_steps: int = STEPS_PER_WEEK
) -> DataFrame:
    """Align the median and 80% interval with the actuals for plotting, from ``history_steps`` before the origin."""
    sample_paths = _read_paths(spark, data_dir)
    series = read_series(spark, data_dir)
    steps = paths.align_forecast(
        sample_paths, series, SERIES_KEYS, FREQ, BAND_LEVELS, history_steps
    )
    return expand_quantile_columns(
        steps.select(*SERIES_KEYS, "origin", "step", "ts", "actual", "quantiles"),
        BAND_LEVELS,
    )


def point_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and median absolute error of each series' median forecasts, raw and as a percentage of its range."""
    medians = _quantile_cases(spark, data_dir, [0.5]).withColumn(
        "predicted", F.col("quantiles")[0]
    )
    return point_errors(
        checkpoint_to_shared_folder(
            medians.select(*SERIES_KEYS, "actual", "predicted")
        ),
        SERIES_KEYS,
    )


def quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted quantile loss over all forecasts at each decile from 10% to 90%."""
    return weighted_quantile_loss(_quantile_cases(spark, data_dir, DECILES), DECILES)


def interval_coverage(
    spark: SparkSession, data_dir: str, confidences: Sequence[float] = range(60, 100, 5)
) -> DataFrame:
    """Compute the empirical coverage of the prediction intervals, by confidence level and lead day."""
    cases = _quantile_cases(spark, data_dir, paths.interval_levels(confidences))
    lower, upper = F.col("lower"), F.col("upper")
    num_covered = F.count_if(
        F.col("actual").between(lower - COVERAGE_TOLERANCE, upper + COVERAGE_TOLERANCE)
    )
    lead_day = (
        (integer_divide(F.col("step") - 1, STEPS_PER_DAY) + 1)
        .cast("int")
        .alias("lead_day")
    )
    return (
        paths.unpack_intervals(cases, confidences)
        .groupBy("confidence", lead_day)
        .agg(
            F.count("*").alias("n_cases"),
            num_covered.alias("n_covered"),
            (num_covered / F.count("*")).alias("coverage"),
            F.avg(upper - lower).alias("mean_width"),
        )
    )


def real_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian, Student-t and L1 losses per series, to help choose a likelihood for real-valued data."""
    actual = F.col("actual")
    mean = F.col("mean")
    stddev = F.sqrt("variance")
    losses = {
        "gaussian_nll": likelihoods.gaussian_nll(actual, mean, stddev),
        "student_nll": likelihoods.student_t_nll(actual, mean, stddev),
        "l1_loss": likelihoods.absolute_error(actual, mean),
    }
    return likelihood_score(
        _moment_cases(spark, data_dir).filter("vary"), SERIES_KEYS, losses
    )


def count_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each count series' negative log-likelihood under negative binomials moment-matched to its draws."""
    actual, mean = F.col("actual"), F.col("mean")
    cases = _moment_cases(spark, data_dir, COUNT_CATEGORY)
    cases = cases.filter(
        (actual >= 0) & is_whole(actual) & (F.col("n_samples") > 1) & (mean > 0)
    )
    dispersion = F.greatest(
        F.try_divide(F.col("variance") - mean, mean * mean), F.lit(MIN_DISPERSION)
    )
    loss = likelihoods.negative_binomial_nll(actual, mean, F.col("dispersion"))
    return likelihood_score(
        cases.withColumn("dispersion", dispersion), SERIES_KEYS, {"nll": loss}
    )


def share_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proportion series' negative log-likelihood under beta distributions moment-matched to its draws."""
    actual, mean = F.col("actual"), F.col("mean")
    cases = _moment_cases(spark, data_dir, SHARE_CATEGORY)
    cases = cases.filter(actual.between(0, 1) & F.col("vary") & (mean > 0) & (mean < 1))
    concentration = F.greatest(
        F.try_divide(mean * (1 - mean), "variance") - 1, F.lit(1.0)
    )
    fitted_df = cases.withColumns(
        {
            "actual": F.least(
                F.greatest(actual, F.lit(SHARE_EPSILON)), F.lit(1 - SHARE_EPSILON)
            ),
            "alpha": mean * concentration,
            "beta": (1 - mean) * concentration,
        }
    )
    return likelihood_score(
        fitted_df,
        SERIES_KEYS,
        {"nll": likelihoods.beta_nll(actual, F.col("alpha"), F.col("beta"))},
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of per-draw absolute errors by lead time, using quantile sketches."""
    steps = paths.step_draws(_read_paths(spark, data_dir), SERIES_KEYS, FREQ)
    levels = (0.5, 0.9)
    draws = _cases(steps, read_series(spark, data_dir)).withColumn(
        "draw", F.explode_outer("draws")
    )
    errors = draws.select(
        "step",
        likelihoods.absolute_error(F.col("actual"), F.col("draw")).alias("error"),
    )
    return expand_quantile_columns(
        approximate_quantiles(errors, ["step"], "error", levels), levels
    )
