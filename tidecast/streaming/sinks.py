"""Helpers for starting streaming queries with exactly-once output.

Each query checkpoints to ``<workspace>/progress/<name>``. If ``interval`` is set, the query triggers at that
interval until stopped. Otherwise it processes all available data and terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidecast.sources.workspace import Location


def _build_stream_writer(
    stream: DataFrame, workspace: Location, name: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option(
        "checkpointLocation", (workspace / "progress" / name).path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    stream: DataFrame, workspace: Location, name: str, interval: str | None
) -> StreamingQuery:
    """Append the rows to the Parquet table ``<workspace>/<name>``."""
    return (
        _build_stream_writer(stream, workspace, name, interval)
        .format("parquet")
        .start((workspace / name).path)
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    workspace: Location,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch ID.

    After a failure, Spark replays the batch with the same ID. ``IncrementalTable`` writes are idempotent per ID.
    """
    return (
        _build_stream_writer(stream, workspace, name, interval)
        .foreachBatch(handler)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
