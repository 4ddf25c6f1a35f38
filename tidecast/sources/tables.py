"""Input table schemas and readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tidecast.limits import STREAM_BYTES_PER_CORE

# Household meter measures, in table column and file field order.
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)

SCHEMAS = {
    "trade_bars": (
        "bar_id bigint, file_name string, mnemonic string, listing_id bigint, trade_date string, "
        "trade_time string, start_price double, traded_volume bigint"
    ),
    "meter_readings": (
        f"meter_id bigint, reading_date string, reading_time string, {MEASURE_FIELDS}, "
        "received_at timestamp_ntz"
    ),
    "load_matrix": "matrix_id bigint, line_no int, loads array<double>",
    "series_records": (
        "series_id bigint, start_ts timestamp_ntz, target array<double>, cat int, "
        "dynamic_feat array<array<double>>"
    ),
    "forecast_paths": "series_id bigint, origin timestamp_ntz, sample_no int, draws array<double>",
    "images": (
        "image_id bigint, dataset string, split string, height int, width int, channels int, "
        "pixels array<smallint>, label int"
    ),
    "feature_rows": "row_id bigint, label string, x1 double, x2 double, x3 double, x4 double",
    "class_scores": (
        "score_id bigint, model string, dataset string, label int, logits array<double>, "
        "scored_at timestamp_ntz"
    ),
    "training_history": (
        "run_id bigint, epoch int, split string, batch_no int, n_examples int, loss double, "
        "accuracy double, seconds double, logged_at timestamp_ntz"
    ),
    "landed_files": (
        "file_id bigint, feed string, file_path string, content_type string, landed_at timestamp_ntz, "
        "content string"
    ),
    "class_labels": "dataset string, class_no int, line string",
    "model_weights": "tensor string, shape array<int>, weights array<double>",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_orderkey bigint, l_suppkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
    "supplier": "s_suppkey bigint, s_nationkey int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. Any backlog is processed in micro-batches of bounded size."""
    batch_bytes = (
        STREAM_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a directory or a glob pattern, so use a glob to support single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
