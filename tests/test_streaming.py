"""Check that streaming results are independent of arrival order, batching and restarts."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests.support import append_input_file, assert_same_rows, copy_tables
from tidecast.functions.timestamps import TWO_HOURS
from tidecast.sources.tables import read_table_stream
from tidecast.streaming import bars, meters, monitoring, scoring

STATIC_TABLES = ("series_records", "model_weights", "class_labels")
JOBS_AND_SOURCES = [
    (bars.stream_bar_file_ingest, "landed_files"),
    (bars.stream_minute_volume, "trade_bars"),
    (meters.stream_meter_forecast, "meter_readings"),
    (monitoring.stream_forecast_errors, "forecast_paths"),
    (monitoring.stream_training_monitor, "training_history"),
    (scoring.stream_feature_scoring, "feature_rows"),
]


@pytest.mark.parametrize(
    ("max_delay", "first_minute"), [(None, (2, 12)), ("3 days", (1, 5))]
)
def test_running_stream_accepts_late_bars_within_max_delay(
    spark, tmp_path, workspace, max_delay, first_minute
):
    def make_bar(bar_id, date, volume):
        return bar_id, "file", "A", 1, date, "09:00", 1.0, volume

    stream_df = read_table_stream(
        spark,
        append_input_file(tmp_path, "trade_bars", [make_bar(1, "2021-03-03", 5)]),
        "trade_bars",
    )
    queries = bars.start_minute_volume(
        stream_df, workspace, "100 milliseconds", max_delay
    )
    try:
        for batch in (
            [make_bar(2, "2022-03-03", 1)],
            [make_bar(3, "2021-03-03", 7), make_bar(4, "n/a", 1)],
        ):
            staging_dir = Path(
                append_input_file(tmp_path / "staged", "trade_bars", batch),
                "trade_bars.parquet",
            )
            (tmp_path / "trade_bars.parquet" / f"{batch[0][0]}.parquet").hardlink_to(
                max(staging_dir.iterdir())
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        bars.minute_table(workspace).read().select("n_bars", "volume"),
        [first_minute, (1, 1)],
    )
    assert [row.bar_id for row in (workspace / "invalid_bars").load().collect()] == [4]


def test_quarantines_late_readings_and_invalid_timestamps(spark, awkward, workspace):
    meters.stream_meter_forecast(spark, awkward, workspace.path)
    assert_same_rows(
        meters.set_aside(workspace).read().groupBy("reason").count(),
        [("late", 1), ("invalid_time", 11)],
    )


def test_meter_forecast_updates_only_when_one_week_context_changes(
    spark, tmp_path, workspace
):
    def ingest_and_get_contexts(*buckets):
        timestamps = [datetime(2021, 1, 4) + bucket * TWO_HOURS for bucket in buckets]
        readings = [
            (1, f"{ts:%d/%m/%Y}", f"{ts:%T}", *[1.0] * 7, ts) for ts in timestamps
        ]
        meters.stream_meter_forecast(
            spark,
            append_input_file(tmp_path, "meter_readings", readings),
            workspace.path,
        )
        latest_batch_dir = max(Path(workspace.path).glob("forecasts/batch-*/v*"))
        return [
            row.context for row in spark.read.parquet(str(latest_batch_dir)).collect()
        ]

    copy_tables(tmp_path, "model_weights")
    assert ingest_and_get_contexts(98, 98, 100) == [[2, 0]]
    assert ingest_and_get_contexts(100) == []
    assert ingest_and_get_contexts(0, 99) == [[0] * 82 + [2, 1]]
    assert meters.bucket_history_table(workspace).read().count() == 4
    assert workspace.children() == ["forecasts", "history", "progress", "set_aside"]
