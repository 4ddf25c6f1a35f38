"""Jobs that summarize the batch logs of training runs. Batches are deduplicated, keeping the latest row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.history import (
    get_latest_batches,
    mark_early_stopping,
    summarize_epochs,
)
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.tables import read_table


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and throughput per run, epoch and split."""
    return summarize_epochs(
        get_latest_batches(read_table(spark, data_dir, "training_history"))
    )


def best_epoch(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Identify each run's improving epochs, best checkpoint and early stopping point."""
    history_df = read_table(spark, data_dir, "training_history").filter(
        F.col("split") == "train"
    )
    losses_df = summarize_epochs(get_latest_batches(history_df)).select(
        "run_id", "epoch", "loss"
    )
    return mark_early_stopping(checkpoint_to_shared_folder(losses_df), patience)
