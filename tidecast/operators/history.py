"""Transformations for training logs, which have one row per logged mini-batch of a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.values import finite, weighted_mean
from tidecast.operators.ordered import (
    MAX,
    MIN,
    SUM,
    SeriesOrder,
    with_running_aggregates,
)
from tidecast.operators.skew import detect_hot_keys, salted_join

BATCH_KEYS = ("run_id", "epoch", "split", "batch_no")
BATCH_VALUES = ("n_examples", "loss", "accuracy", "seconds")
LOSS_TOLERANCE = 1e-9


def get_latest_batches(log: DataFrame) -> DataFrame:
    """Return the latest record for each batch, removing the duplicates logged by restarted runs."""
    latest = (F.max_by(column, "logged_at").alias(column) for column in BATCH_VALUES)
    return log.groupBy(*BATCH_KEYS).agg(F.max("logged_at").alias("logged_at"), *latest)


def summarize_epochs(batches: DataFrame) -> DataFrame:
    """Compute loss, accuracy and throughput per run, epoch and split.

    Means are weighted by example count so that a smaller final batch is not overweighted.
    """
    has_duration = finite("seconds") > 0

    def sum_timed_batches(column: str) -> Column:
        return F.sum(F.when(has_duration, F.col(column)))

    non_empty = batches.filter(F.col("n_examples") > 0)
    return non_empty.groupBy("run_id", "epoch", "split").agg(
        F.count("*").alias("n_batches"),
        F.sum("n_examples").alias("n_examples"),
        weighted_mean("loss", "n_examples").alias("loss"),
        weighted_mean("accuracy", "n_examples").alias("accuracy"),
        sum_timed_batches("seconds").alias("seconds"),
        (sum_timed_batches("n_examples") / sum_timed_batches("seconds")).alias(
            "examples_per_second"
        ),
    )


def mark_early_stopping(losses: DataFrame, patience: int) -> DataFrame:
    """Simulate early stopping on the ``loss`` per run and epoch, adding ``improved``, ``best_epoch`` and ``stop``."""
    runs = SeriesOrder.measured(losses, ["run_id"], ["epoch"])
    loss = F.col("loss")
    improved = F.col("improved")
    position = F.col("position")
    with_prior_min = with_running_aggregates(
        losses,
        runs,
        {"lowest": (MIN, loss), "position": (SUM, F.lit(1))},
        inclusive=False,
    )
    flagged = with_prior_min.withColumns(
        {
            "improved": F.coalesce(
                F.col("lowest") - loss > LOSS_TOLERANCE, loss.isNotNull()
            ),
            "position": F.coalesce(position, F.lit(0)),
        }
    )
    with_best = with_running_aggregates(
        flagged, runs, {"best": (MAX, F.when(improved, F.struct(position, "epoch")))}
    )
    with_best = with_best.withColumn(
        "stop", position - F.coalesce("best.position", F.lit(-1)) == patience
    )
    with_stopped = with_running_aggregates(
        with_best, runs, {"stopped": (MAX, F.col("stop"))}, inclusive=False
    )
    return with_stopped.filter(~F.col("stopped").eqNullSafe(True)).select(
        "run_id",
        "epoch",
        "loss",
        "improved",
        F.col("best.epoch").alias("best_epoch"),
        "stop",
    )


def run_status(losses: DataFrame) -> DataFrame:
    """Summarize each run: last epoch and loss, best loss, the first epoch to reach it, and the epochs since then."""
    min_losses = losses.groupBy("run_id").agg(F.min("loss").alias("lowest"))
    joined = salted_join(
        losses, min_losses, ["run_id"], detect_hot_keys(losses, ["run_id"]), ["epoch"]
    )
    best_epoch = F.min(
        F.when(F.col("loss") - F.col("lowest") <= LOSS_TOLERANCE, F.col("epoch"))
    )
    return joined.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max_by("loss", "epoch").alias("last_loss"),
        F.min("loss").alias("best_loss"),
        best_epoch.alias("best_epoch"),
        (F.max("epoch") - best_epoch).alias("epochs_since_best"),
    )
