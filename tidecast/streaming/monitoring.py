"""Streaming jobs that monitor forecast errors and training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.timestamps import shift
from tidecast.functions.values import is_finite
from tidecast.operators.history import (
    BATCH_KEYS,
    get_latest_batches,
    run_status,
    summarize_epochs,
)
from tidecast.operators.metrics import rmse
from tidecast.operators.records import with_actuals
from tidecast.plans.series import FREQ, SERIES_KEYS, read_series
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.incremental import (
    IncrementalTable,
    add_up,
    keep_greatest,
    within_bounds_of,
)
from tidecast.sources.tables import read_table_stream
from tidecast.sources.workspace import Location, open_workspace
from tidecast.streaming.sinks import await_all, for_each_batch

FORECAST_KEYS = [*SERIES_KEYS, "origin"]
EPOCH_KEYS = ["run_id", "epoch"]
_FORECAST_KEY_FIELDS = "series_id bigint, origin timestamp_ntz"


def error_table(workspace: Location) -> IncrementalTable:
    """Return the ``errors`` table, which has one row per forecast."""
    schema = f"{_FORECAST_KEY_FIELDS}, n_paths bigint, n_scored bigint, rmse double"
    return IncrementalTable(workspace / "errors", schema, FORECAST_KEYS)


def start_forecast_errors(
    paths: DataFrame,
    records: DataFrame,
    workspace: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the RMSE of each forecast's mean path into ``errors``.

    Actuals come from the static series ``records``. Duplicates can arrive arbitrarily late, so every path key
    is stored in the ``seen`` table. Unlike streaming ``dropDuplicates``, this deduplicates before the shuffle
    and keeps no state in memory. Draws are stored only as per-step aggregates in the ``steps`` table, where a
    placeholder draw of 0 at step 0 counts the paths.
    """
    path_keys = [*FORECAST_KEYS, "sample_no"]
    schema = f"{_FORECAST_KEY_FIELDS}, step int, n_draws bigint, total double"
    origin_date = F.to_date("origin")
    seen = IncrementalTable(
        workspace / "seen",
        f"{_FORECAST_KEY_FIELDS}, sample_no int",
        partition_by=origin_date,
    )
    steps = IncrementalTable(
        workspace / "steps",
        schema,
        [*FORECAST_KEYS, "step"],
        add_up,
        partition_by=origin_date,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint_to_shared_folder(
            seen.lacking(batch_df.dropDuplicates(path_keys), path_keys)
        )
        padded_draws = F.array_prepend(F.coalesce("draws", F.array()), 0.0)
        draws = new_df.select(
            *FORECAST_KEYS, F.posexplode(padded_draws).alias("step", "draw")
        ).filter(is_finite("draw"))
        steps.add(
            draws.groupBy(*steps.keys).agg(
                F.count("*").alias("n_draws"), F.sum("draw").alias("total")
            ),
            batch_id,
        )
        affected = steps.read(matching=new_df.select(*FORECAST_KEYS)).withColumn(
            "ts", shift("origin", "step", FREQ)
        )
        actual = F.when(F.col("step") > 0, F.col("actual"))
        series_ids = new_df.select(*SERIES_KEYS).distinct()
        matched_records = within_bounds_of(series_ids, records).join(
            series_ids, SERIES_KEYS, "left_semi"
        )
        errors = (
            with_actuals(affected, matched_records, SERIES_KEYS, FREQ)
            .groupBy(*FORECAST_KEYS)
            .agg(
                F.max("n_draws").alias("n_paths"),
                F.count(actual).alias("n_scored"),
                rmse(actual, F.col("total") / F.col("n_draws")).alias("rmse"),
            )
        )
        error_table(workspace).add(errors, batch_id)
        # Mark paths as seen last, so that replaying an incomplete batch treats the same paths as new.
        seen.add(new_df, batch_id)

    return for_each_batch(paths, process_batch, workspace, "errors", interval)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each forecast's error against the known actuals while its sampled paths stream in."""
    workspace = open_workspace(spark, output, "stream_forecast_errors")
    paths = read_table_stream(spark, data_dir, "forecast_paths")
    await_all([start_forecast_errors(paths, read_series(spark, data_dir), workspace)])
    return error_table(workspace).read()


def _status_table(workspace: Location) -> IncrementalTable:
    schema = "run_id bigint, last_epoch int, last_loss double, best_loss double, best_epoch int, epochs_since_best int"
    return IncrementalTable(workspace / "status", schema, ["run_id"])


def read_run_status(workspace: Location) -> DataFrame:
    """Return the status of every run with at least one non-empty training batch."""
    return _status_table(workspace).read().filter(F.isnotnull("last_epoch"))


def start_training_monitor(
    log: DataFrame, workspace: Location, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the ``status`` table from a stream of training batch logs.

    A restarted run can overwrite any earlier batch, so the latest version of each is stored in ``batches``.
    Only the epochs affected by a micro-batch are re-aggregated and upserted into ``epochs``.
    """
    schema = (
        "run_id bigint, epoch int, split string, batch_no int, logged_at timestamp_ntz, n_examples int, "
        "loss double, accuracy double, seconds double"
    )
    epoch_schema = "run_id bigint, epoch int, n_batches bigint, loss double"
    batches = IncrementalTable(
        workspace / "batches",
        schema,
        BATCH_KEYS,
        keep_greatest,
        partition_by=F.col("run_id"),
    )
    epochs = IncrementalTable(
        workspace / "epochs", epoch_schema, EPOCH_KEYS, partition_by=F.col("run_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_batches = checkpoint_to_shared_folder(get_latest_batches(batch_df))
        batches.add(latest_batches, batch_id)
        # If all batches of an epoch or run are replaced by empty ones, a tombstone row of nulls supersedes its old row.
        affected = latest_batches.select(*EPOCH_KEYS).distinct()
        epochs.add(
            affected.join(
                summarize_epochs(batches.read(matching=affected)), EPOCH_KEYS, "left"
            ),
            batch_id,
        )
        run_ids = latest_batches.select("run_id").distinct()
        status = run_status(
            epochs.read(matching=run_ids).filter(F.isnotnull("n_batches"))
        )
        _status_table(workspace).add(run_ids.join(status, "run_id", "left"), batch_id)

    return for_each_batch(
        log.filter(F.col("split") == "train"),
        process_batch,
        workspace,
        "status",
        interval,
    )


def stream_training_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each training run's latest loss, best epoch and epochs since the best as its logs stream in."""
    workspace = open_workspace(spark, output, "stream_training_monitor")
    await_all(
        [
            start_training_monitor(
                read_table_stream(spark, data_dir, "training_history"), workspace
            )
        ]
    )
    return read_run_status(workspace)
