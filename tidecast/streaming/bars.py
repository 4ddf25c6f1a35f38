"""Streaming ingestion and aggregation of trade bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.timestamps import MINUTE, bucket_start, timestamp_literal
from tidecast.operators.prepare import concat_tables
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources.delimited import BAR_SCHEMA, REJECTED_SCHEMA, parse_bars
from tidecast.sources.incremental import IncrementalTable, add_up
from tidecast.sources.lines import explode_lines
from tidecast.sources.observations import split_valid_bars
from tidecast.sources.tables import read_table_stream
from tidecast.sources.workspace import Location, open_workspace
from tidecast.streaming.sinks import append_to_table, await_all, for_each_batch


def ingest_report_table(workspace: Location) -> IncrementalTable:
    """Return the report table, with one row per ingested file. ``volume`` is NULL if the sum overflows 64 bits."""
    return IncrementalTable(
        workspace / "report",
        "file_id bigint, n_kept bigint, n_rejected bigint, volume bigint",
    )


def start_bar_file_ingest(
    files: DataFrame, workspace: Location, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of ``file_id`` and ``content`` into the ``bars``, ``rejected`` and ``report`` tables."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        bars, rejected = parse_bars(explode_lines(batch))
        bars = checkpoint_to_shared_folder(bars)
        IncrementalTable(workspace / "bars", BAR_SCHEMA).add(bars, batch_id)
        IncrementalTable(workspace / "rejected", REJECTED_SCHEMA).add(
            rejected, batch_id
        )
        report = (
            concat_tables([batch.select("file_id"), bars, rejected])
            .groupBy("file_id")
            .agg(
                (F.count("line_no") - F.count("reason")).alias("n_kept"),
                F.count("reason").alias("n_rejected"),
                F.try_sum(F.coalesce("traded_volume", F.lit(0))).alias("volume"),
            )
        )
        ingest_report_table(workspace).add(report, batch_id)

    return for_each_batch(
        files.select("file_id", "content"), ingest_batch, workspace, "bars", interval
    )


def stream_bar_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each new hourly bar file exactly once and return the per-file ingest report."""
    workspace = open_workspace(spark, output, "stream_bar_file_ingest")
    files = read_table_stream(spark, data_dir, "landed_files").filter(
        F.col("feed") == "bars"
    )
    await_all([start_bar_file_ingest(files, workspace)])
    return ingest_report_table(workspace).read()


def minute_table(workspace: Location) -> IncrementalTable:
    """Return the table of totals per security and minute. Batches add partial sums, so the stream is stateless."""
    schema = "mnemonic string, ts timestamp_ntz, n_bars bigint, volume bigint, price_sum double, n_prices bigint"
    return IncrementalTable(workspace / "minutes", schema, ["mnemonic", "ts"], add_up)


def start_minute_volume(
    bars: DataFrame,
    workspace: Location,
    interval: str | None = None,
    max_delay: str | None = None,
) -> list[StreamingQuery]:
    """Aggregate a stream of bars into ``minutes``, and append bars with invalid timestamps to ``invalid_bars``.

    By default, late bars are always included. A ``max_delay`` such as '3 days' acts as a watermark: bars for minutes
    at least that far behind the latest minute of previous batches are dropped.
    """
    valid, invalid = split_valid_bars(bars)
    bucketed = valid.filter(F.isnotnull("mnemonic")).withColumn(
        "ts", bucket_start("ts", MINUTE)
    )
    minutes = minute_table(workspace)
    event_time_table = IncrementalTable(workspace / "clock", "newest timestamp_ntz")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if max_delay and (
            max_event_time := event_time_table.read().select(F.max("newest")).first()[0]
        ):
            batch = batch.filter(
                F.col("ts")
                > timestamp_literal(max_event_time) - F.lit(max_delay).cast("interval")
            )
        partial_sums = batch.groupBy(*minutes.keys).agg(
            F.count("*").alias("n_bars"),
            F.coalesce(F.sum("traded_volume"), F.lit(0)).alias("volume"),
            F.sum("start_price").alias("price_sum"),
            F.count("start_price").alias("n_prices"),
        )
        minutes.add(partial_sums, batch_id)
        if max_delay:
            event_time_table.add(batch.select(F.max("ts").alias("newest")))

    return [
        for_each_batch(bucketed, upsert_batch, workspace, "minutes", interval),
        append_to_table(invalid, workspace, "invalid_bars", interval),
    ]


def stream_minute_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each security's volume and mean price per minute, including late bars."""
    workspace = open_workspace(spark, output, "stream_minute_volume")
    await_all(
        start_minute_volume(read_table_stream(spark, data_dir, "trade_bars"), workspace)
    )
    mean_price = F.try_divide("price_sum", "n_prices").alias("mean_price")
    return (
        minute_table(workspace)
        .read()
        .select("mnemonic", "ts", "n_bars", "volume", mean_price)
    )
