"""Rolling forecasts from a stream of meter readings.

Lateness is determined by each reading's arrival time rather than a watermark, which would make the result
depend on micro-batch boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidecast.functions.timestamps import (
    EPOCH,
    TWO_HOURS,
    bucket_start,
    shift,
    since_epoch,
    timestamp_literal,
)
from tidecast.functions.values import finite
from tidecast.models.stored_recurrent import forecast_means, load_path_model
from tidecast.operators.prepare import concat_tables, with_column_computed_once
from tidecast.plans.meters import POWER
from tidecast.plans.series import STEPS_PER_WEEK
from tidecast.session import checkpoint_to_shared_folder
from tidecast.shipping import ship_package
from tidecast.sources.incremental import IncrementalTable, add_up
from tidecast.sources.model_store import Tensors
from tidecast.sources.observations import reading_time
from tidecast.sources.tables import SCHEMAS, read_table, read_table_stream
from tidecast.sources.workspace import Location, open_workspace
from tidecast.streaming.sinks import await_all, for_each_batch

ALLOWED_LATENESS = TWO_HOURS
# Per-meter state: the latest bucket (numbered from the Unix epoch) and power sums for it and up to a week before it.
_STATE_SCHEMA = "open_no bigint, powers array<double>"
_UPDATE_SCHEMA = "meter_id bigint, bucket_nos array<bigint>, powers array<double>, open_no bigint, context array<double>"


def bucket_history_table(workspace: Location) -> IncrementalTable:
    """Return the table of total ``power`` per meter and bucket."""
    schema = "meter_id bigint, bucket timestamp_ntz, power double"
    return IncrementalTable(
        workspace / "history", schema, ["meter_id", "bucket"], add_up
    )


def set_aside(workspace: Location) -> IncrementalTable:
    """Return the quarantine table of rejected readings and their rejection ``reason``."""
    return IncrementalTable(
        workspace / "set_aside", f"{SCHEMAS['meter_readings']}, reason string"
    )


def forecast_table(workspace: Location) -> IncrementalTable:
    """Return the table of each meter's current forecast, which starts at its ``open_bucket``."""
    schema = "meter_id bigint, open_bucket timestamp_ntz, context array<double>, forecast array<double>"
    return IncrementalTable(
        workspace / "forecasts", schema, ["meter_id"], partition_by=F.col("meter_id")
    )


def _sum_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate power to limit skew from hot meters. A streaming aggregation would keep every bucket in state."""
    for batch in batches:
        groups = pa.table(batch).group_by(["meter_id", "bucket_no"], use_threads=False)
        yield from groups.aggregate([("power", "sum")]).rename_columns(
            {"power_sum": "power"}
        ).to_batches()


def _update_week_buffer(
    open_no: int, week_buffer: np.ndarray, bucket_nos: np.ndarray, powers: np.ndarray
) -> tuple[int, np.ndarray]:
    """Merge new sums into a meter's state. Buckets older than a week only zero-pad the buffer to full length."""
    bucket_nos = np.concatenate(
        [open_no + np.arange(1 - len(week_buffer), 1), bucket_nos]
    )
    open_no = int(bucket_nos.max())
    offsets = bucket_nos - max(bucket_nos.min(), open_no - STEPS_PER_WEEK)
    return open_no, np.bincount(
        offsets[offsets >= 0], np.concatenate([week_buffer, powers])[offsets >= 0]
    )


def _update_meter_state(
    key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a meter's state and emit its new sums. The last row includes ``context`` if it changed or advanced."""
    prev_open_no, prev_buffer = state.get if state.exists else (0, [])
    open_no = prev_open_no
    week_buffer = np.array(prev_buffer)
    update = None
    for part in parts:
        if update:
            yield pd.DataFrame([update])
        bucket_nos = part["bucket_no"].to_numpy()
        powers = part["power"].to_numpy()
        open_no, week_buffer = _update_week_buffer(
            open_no, week_buffer, bucket_nos, powers
        )
        update = {
            "meter_id": key[0],
            "bucket_nos": bucket_nos,
            "powers": powers,
            "open_no": open_no,
            "context": None,
        }
    state.update((open_no, week_buffer.tolist()))
    if len(week_buffer) > 1 and (
        open_no != prev_open_no
        or not np.array_equal(week_buffer[:-1], prev_buffer[:-1])
    ):
        update["context"] = week_buffer[:-1]
    yield pd.DataFrame([update])


def _with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Add each reading's ``bucket`` and rejection ``reason`` (NULL for valid readings)."""
    timestamped = with_column_computed_once(readings, "ts", reading_time())
    # Bucketing drops rows with a NULL timestamp, so fall back to received_at to keep them for quarantine.
    bucketed = timestamped.withColumn(
        "bucket", bucket_start(F.coalesce("ts", "received_at"), TWO_HOURS)
    )
    is_late = F.col("received_at") - F.col("bucket") > F.lit(
        TWO_HOURS + ALLOWED_LATENESS
    )
    return bucketed.withColumn(
        "reason", F.when(F.isnull("ts"), "invalid_time").when(is_late, "late")
    )


def start_meter_forecast(
    readings: DataFrame,
    model: Tensors,
    workspace: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``history`` and ``forecasts``. Readings that are late or have invalid timestamps go to ``set_aside``.

    Each meter's last week is kept in keyed state, so a batch only writes to these tables and never reads them.
    """
    ship_package(workspace.spark)
    flagged = _with_rejection_reason(readings)
    valid = flagged.filter(F.isnull("reason")).select(
        "meter_id",
        since_epoch("bucket", TWO_HOURS).alias("bucket_no"),
        finite(POWER, 0.0).alias("power"),
    )
    by_meter = valid.mapInArrow(_sum_within_batches, valid.schema).groupBy("meter_id")
    updates = by_meter.applyInPandasWithState(
        _update_meter_state,
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint_to_shared_folder(batch)
        set_aside(workspace).add(batch.filter(F.isnotnull("reason")), batch_id)
        epoch = timestamp_literal(EPOCH)
        partial_sums = batch.select(
            "meter_id", F.inline(F.arrays_zip("bucket_nos", "powers"))
        )
        by_bucket = partial_sums.groupBy(
            "meter_id", shift(epoch, "bucket_nos", TWO_HOURS).alias("bucket")
        )
        bucket_history_table(workspace).add(
            by_bucket.agg(F.sum("powers").alias("power")), batch_id
        )
        changed_meters = batch.filter(F.isnotnull("context"))
        contexts = changed_meters.select(
            "meter_id",
            shift(epoch, "open_no", TWO_HOURS).alias("open_bucket"),
            "context",
        )
        forecast_table(workspace).add(
            forecast_means(contexts, model, STEPS_PER_WEEK), batch_id
        )

    changes = concat_tables([updates, flagged.filter(F.isnotnull("reason"))])
    return for_each_batch(changes, write_batch, workspace, "forecasts", interval)


def stream_meter_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each meter's one-week power forecast as its buckets close, using the stored ``path_lstm`` model."""
    workspace = open_workspace(spark, output, "stream_meter_forecast")
    model = load_path_model(read_table(spark, data_dir, "model_weights"))
    await_all(
        [
            start_meter_forecast(
                read_table_stream(spark, data_dir, "meter_readings"), model, workspace
            )
        ]
    )
    steps = (
        forecast_table(workspace)
        .read()
        .select(
            "meter_id",
            "open_bucket",
            F.posexplode("forecast").alias("position", "forecast"),
        )
    )
    step = F.col("position") + 1
    ts = shift("open_bucket", "position", TWO_HOURS)
    return steps.select("meter_id", step.alias("step"), ts.alias("ts"), "forecast")
