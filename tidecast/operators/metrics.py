"""Forecast evaluation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.likelihoods import absolute_error, pinball_loss
from tidecast.functions.values import ColumnOrName, as_column
from tidecast.operators.quantiles import exact_quantiles


def rmse(
    actual: ColumnOrName = "actual", predicted: ColumnOrName = "predicted"
) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring rows where either value is NULL."""
    error = as_column(predicted).cast("double") - as_column(actual)
    return F.sqrt(F.avg(error * error))


def point_errors(
    df: DataFrame,
    keys: Sequence[str],
    actual_col: str = "actual",
    predicted_col: str = "predicted",
    bounded: bool = False,
) -> DataFrame:
    """Compute ``n_cases``, ``rmse``, ``mad`` (median absolute error), ``nrmse`` and ``nmad`` per group.

    ``nrmse`` and ``nmad`` are percentages of the range of the actuals, and NULL if that range is 0. Rows
    missing either value are excluded. See ``exact_quantiles`` for ``bounded``.
    """
    valid_df = df.dropna(subset=[actual_col, predicted_col])
    valid_df = valid_df.withColumn(
        "_error", absolute_error(F.col(actual_col).cast("double"), F.col(predicted_col))
    )
    aggregates = [
        F.count("*").alias("n_cases"),
        rmse(actual_col, predicted_col).alias("rmse"),
        (F.max(actual_col).cast("double") - F.min(actual_col)).alias("_range"),
    ]
    median = F.col("quantiles")[0]
    return exact_quantiles(valid_df, keys, "_error", [0.5], aggregates, bounded).select(
        *keys,
        "n_cases",
        "rmse",
        median.alias("mad"),
        F.try_divide(F.col("rmse") * 100, "_range").alias("nrmse"),
        F.try_divide(median * 100, "_range").alias("nmad"),
    )


def weighted_quantile_loss(df: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Compute ``2 * sum(pinball_loss) / sum(abs(actual))`` per quantile level, reporting the level as ``percent``.

    Expects an ``actual`` column and a ``quantiles`` array in the same order as ``levels``.
    """
    valid_df = df.dropna(subset=["actual", "quantiles"])
    pairs = F.arrays_zip(
        F.lit(list(levels)).alias("level"), F.col("quantiles").alias("quantile")
    )
    loss = pinball_loss(F.col("actual"), F.col("quantile"), F.col("level"))
    per_level = valid_df.select("actual", F.inline(pairs)).groupBy("level")
    return per_level.agg(
        F.round(F.col("level") * 100).cast("int").alias("percent"),
        F.count("*").alias("n_cases"),
        F.try_divide(F.sum(loss) * 2, F.sum(F.abs("actual"))).alias("weighted_loss"),
    ).drop("level")


def prediction_interval_scores(
    df: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Score ``quantiles`` against ``actual``. ``levels`` must be ascending and include the median.

    Returns, per group, ``n_scored``, the ``rmse`` of the median, the ``coverage`` of the outermost interval,
    and ``weighted_loss``, which is ``weighted_quantile_loss`` averaged over the levels.
    """
    actual = F.col("actual")
    quantiles = {level: F.col("quantiles")[i] for i, level in enumerate(levels)}
    loss = sum(
        pinball_loss(actual, quantile, F.lit(level))
        for level, quantile in quantiles.items()
    ) / len(levels)
    return df.groupBy(*keys).agg(
        F.count(actual).alias("n_scored"),
        rmse(actual, quantiles[0.5]).alias("rmse"),
        F.avg(
            actual.between(quantiles[levels[0]], quantiles[levels[-1]]).cast("int")
        ).alias("coverage"),
        F.try_divide(F.sum(loss) * 2, F.sum(F.abs(actual))).alias("weighted_loss"),
    )


def likelihood_score(
    df: DataFrame, keys: Sequence[str], losses: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n_cases`` and the mean of each loss per group. See ``functions.likelihoods`` for example losses."""
    mean_losses = (F.avg(loss).alias(name) for name, loss in losses.items())
    return df.groupBy(*keys).agg(F.count("*").alias("n_cases"), *mean_losses)
