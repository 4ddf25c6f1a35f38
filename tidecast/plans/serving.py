"""Batch jobs that process the requests and responses of a forecasting service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.timestamps import shift
from tidecast.functions.values import integer_divide
from tidecast.models.stored_recurrent import (
    answer_requests,
    load_path_model,
    recent_context,
)
from tidecast.operators.prepare import with_column_computed_once
from tidecast.operators.records import last_timestamp, series_length
from tidecast.operators.skew import estimate_task_count
from tidecast.plans.series import FREQ, SERIES_KEYS, STEPS_PER_WEEK, read_series
from tidecast.session import checkpoint_to_shared_folder
from tidecast.sources import exchange
from tidecast.sources.feeds import landed_files
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import open_workspace

_INSTANCES_PER_TASK = 20_000


def forecast_request_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each non-empty series as a JSON forecast ``request``, with summary columns parsed from that JSON."""
    series = read_series(spark, data_dir, spread=True).filter(series_length() > 0)
    instance = F.from_json("request", exchange.REQUEST_SCHEMA)["instances"][0]
    return with_column_computed_once(
        exchange.encode_requests(series, SERIES_KEYS), "sent", instance
    ).select(
        *SERIES_KEYS,
        "request",
        "sent.start",
        F.array_size("sent.target").alias("n_values"),
        F.array_size(F.filter("sent.target", lambda value: F.isnan(value))).alias(
            "n_missing"
        ),
        "sent.cat",
        F.coalesce(F.array_size("sent.dynamic_feat"), F.lit(0)).alias("n_features"),
    )


def forecast_response_parsing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the logged responses into timestamped quantile and sample rows.

    Writes malformed files and error responses to ``rejected``.
    """
    workspace = open_workspace(spark, output, "forecast_response_parsing")
    exchanges = exchange.parse_exchanges(landed_files(spark, data_dir, "exchange"))
    (workspace / "rejected").store(
        exchange.find_invalid_exchanges(exchanges, need_response=True)
    )
    return exchange.explode_predictions(exchanges, FREQ)


def forecast_request_serving(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the logged requests with the stored ``path_lstm``, returning one row per requested quantile and timestamp.

    Writes invalid requests to ``rejected`` and one JSON response per request to ``responses``. Responses over
    32 MiB are split across rows ordered by ``part_no``.
    """
    workspace = open_workspace(spark, output, "forecast_request_serving")
    model = load_path_model(read_table(spark, data_dir, "model_weights"))
    parsed_df = exchange.parse_exchanges(
        landed_files(spark, data_dir, "exchange")
    ).drop("predictions")
    exchanges = checkpoint_to_shared_folder(
        parsed_df.withColumn("content", F.when(F.isnull("instances"), F.col("content")))
    )
    (workspace / "rejected").store(
        exchange.find_invalid_exchanges(exchanges, need_response=False)
    )

    context_columns = {
        "origin": last_timestamp(FREQ),
        "context": recent_context(STEPS_PER_WEEK),
    }
    instances = checkpoint_to_shared_folder(
        exchange.extract_requested_series(exchanges)
        .withColumns(context_columns)
        .drop("start_ts", "target")
    )
    repartitioned_df = instances.repartition(
        estimate_task_count(instances, instances.count(), _INSTANCES_PER_TASK)
    )
    forecasts = checkpoint_to_shared_folder(
        answer_requests(
            repartitioned_df,
            ["file_id", "instance_no", "origin"],
            model,
            STEPS_PER_WEEK,
        )
    )
    (workspace / "responses").store(
        exchange.encode_responses(exchanges, forecasts, STEPS_PER_WEEK)
    )

    position = F.col("position")
    return forecasts.select(
        "*", F.posexplode("values").alias("position", "value")
    ).select(
        "file_id",
        "instance_no",
        F.get("quantiles", integer_divide(position, STEPS_PER_WEEK).cast("int")).alias(
            "quantile"
        ),
        shift("origin", position % STEPS_PER_WEEK + 1, FREQ).alias("ts"),
        "value",
    )
