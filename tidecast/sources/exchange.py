"""Encode and parse the JSON messages of a forecasting service.

A request is ``{"instances": [series records], "configuration": {"num_samples", "output_types",
"quantiles"}}``. Its response is ``{"predictions": [{"quantiles": {level: [values]}, "samples": [[values]]}]}``,
with one prediction per instance. A logged exchange is a file containing ``{"request": ..., "response": ...}``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.arrays import slice_from
from tidecast.functions.json_values import (
    json_int,
    json_number,
    json_numbers,
    parse_json_as,
)
from tidecast.functions.timestamps import parse_datetime, shift
from tidecast.functions.values import parse_number, integer_divide
from tidecast.operators.ordered import SUM, SeriesOrder, with_running_aggregates
from tidecast.operators.prepare import with_column_computed_once
from tidecast.operators.skew import detect_hot_keys
from tidecast.sources.record_files import JSON_OPTIONS, RECORD_FIELDS, to_file_layout

DEFAULT_SAMPLES = 100
DEFAULT_QUANTILES = ("0.1", "0.5", "0.9")
RESPONSE_PART_BYTES = 32 << 20

REQUEST_SCHEMA = f"instances array<struct<{RECORD_FIELDS}>>"
_INSTANCES_FIELD = "instances: array<struct<start: string, target: array<variant>>>"
_CONFIGURATION_FIELD = "configuration: struct<num_samples: variant, output_types: array<string>, quantiles: array<string>>"
_PREDICTIONS_FIELD = "predictions: array<struct<quantiles: map<string, array<variant>>, samples: array<array<variant>>>>"
_EXCHANGE_SCHEMA = f"struct<request: struct<{_INSTANCES_FIELD}, {_CONFIGURATION_FIELD}>, response: struct<{_PREDICTIONS_FIELD}>>"


def encode_requests(
    records: DataFrame,
    keys: Sequence[str],
    num_samples: int = DEFAULT_SAMPLES,
    quantiles: Sequence[str | float] = DEFAULT_QUANTILES,
    return_samples: bool = False,
) -> DataFrame:
    """Serialize each series record as a JSON ``request``."""
    feature_arrays = F.transform(
        "dynamic_feat", lambda feature: F.coalesce(feature, F.array())
    )
    features = F.when(F.array_size("dynamic_feat") > 0, feature_arrays).alias(
        "dynamic_feat"
    )
    configuration = F.struct(
        F.lit(num_samples).alias("num_samples"),
        F.lit(["quantiles", "samples"] if return_samples else ["quantiles"]).alias(
            "output_types"
        ),
        F.lit([str(level) for level in quantiles]).alias("quantiles"),
    )
    instances = F.array(F.struct("start", "target", "cat", features))
    request = F.struct(
        instances.alias("instances"), configuration.alias("configuration")
    )
    return with_column_computed_once(
        to_file_layout(records), "request", F.to_json(request, JSON_OPTIONS)
    ).select(*keys, "request")


def parse_exchanges(files: DataFrame) -> DataFrame:
    """Parse ``instances``, ``configuration`` and ``predictions`` per ``file_id``. Malformed fields are NULL."""
    parsed = with_column_computed_once(
        files, "exchange", parse_json_as("content", _EXCHANGE_SCHEMA)
    )
    return parsed.select(
        "file_id", "content", "exchange.request.*", "exchange.response.*"
    )


def find_invalid_exchanges(exchanges: DataFrame, need_response: bool) -> DataFrame:
    """Return the ``content`` and ``reason`` of files with a malformed request or missing required predictions."""
    reason = F.when(F.isnull("instances"), "unreadable_request")
    if need_response:
        reason = reason.when(F.isnull("predictions"), "error_response")
    return exchanges.select("file_id", reason.alias("reason"), "content").filter(
        F.isnotnull("reason")
    )


def _explode_valid_instances(
    exchanges: DataFrame, entries: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode ``entries`` (structs with an ``instances`` field), keeping those with a valid start and target."""
    exploded = exchanges.select(
        "file_id",
        *passthrough_cols,
        F.posexplode(entries).alias("instance_no", "entry"),
    )
    timestamped = exploded.withColumn(
        "start_ts", parse_datetime(F.col("entry.instances.start"))
    )
    return timestamped.filter(
        F.isnotnull("start_ts") & F.isnotnull("entry.instances.target")
    )


def explode_predictions(exchanges: DataFrame, freq: timedelta) -> DataFrame:
    """Return one row per predicted ``value``, with its ``ts``, ``member`` (quantile or sample) and ``level``."""

    def build_member(name: Column, level: Column, values: Column) -> Column:
        return F.struct(
            name.alias("member"), level.alias("level"), values.alias("values")
        )

    quantiles = F.transform(
        F.map_entries("entry.predictions.quantiles"),
        lambda pair: build_member(
            pair["key"], F.round(parse_number(pair["key"]), 6), pair["value"]
        ),
    )
    samples = F.transform(
        "entry.predictions.samples",
        lambda path, i: build_member(
            F.concat(F.lit("sample_"), i.cast("string")),
            F.lit(None).cast("double"),
            path,
        ),
    )
    pairs = _explode_valid_instances(
        exchanges, F.arrays_zip("instances", "predictions")
    )
    members = pairs.withColumn(
        "first", shift("start_ts", F.array_size("entry.instances.target"), freq)
    ).select(
        "file_id",
        "instance_no",
        "first",
        F.inline(F.flatten(F.array_compact(F.array(quantiles, samples)))),
    )
    return members.select(
        "*", F.posexplode("values").alias("position", "value")
    ).select(
        "file_id",
        "instance_no",
        "member",
        shift("first", "position", freq).alias("ts"),
        "level",
        json_number(F.col("value")).alias("value"),
    )


def extract_requested_series(exchanges: DataFrame) -> DataFrame:
    """Return valid, non-empty instances as series records with their request options.

    The options are ``num_samples``, ``wants_samples`` and ``quantiles`` (distinct levels in [0, 1], as strings).
    """
    requested_quantiles = F.coalesce(
        "configuration.quantiles", F.lit(list(DEFAULT_QUANTILES))
    )
    num_samples = json_int(F.col("configuration.num_samples"))
    instances = _explode_valid_instances(
        exchanges, F.arrays_zip("instances"), "configuration"
    )
    return instances.filter(F.array_size("entry.instances.target") > 0).select(
        "file_id",
        "instance_no",
        "start_ts",
        json_numbers("entry.instances.target").alias("target"),
        F.when(num_samples > 0, num_samples)
        .otherwise(DEFAULT_SAMPLES)
        .alias("num_samples"),
        F.array_contains("configuration.output_types", "samples")
        .eqNullSafe(True)
        .alias("wants_samples"),
        F.filter(
            F.array_distinct(requested_quantiles),
            lambda level: parse_number(level).between(0, 1),
        ).alias("quantiles"),
    )


def _prediction_json_fragment(horizon: int) -> Column:
    """Serialize one forecast block as a fragment of its instance's JSON prediction."""

    def chunk_by_horizon(array_col: str) -> Column:
        starts = F.when(
            F.array_size(array_col) > 0,
            F.sequence(F.lit(0), F.array_size(array_col) - 1, F.lit(horizon)),
        )
        return F.transform(starts, lambda start: slice_from(array_col, start, horizon))

    has_samples = F.array_size("samples") > 0
    quantiles_json = F.to_json(
        F.map_from_arrays(
            "quantiles", F.coalesce(chunk_by_horizon("values"), F.array())
        ),
        JSON_OPTIONS,
    )
    prefix = F.concat_ws(
        "", F.lit('{"quantiles":'), quantiles_json, F.when(has_samples, ',"samples":[')
    )
    samples_json = F.array_join(
        F.transform(
            chunk_by_horizon("samples"), lambda path: F.to_json(path, JSON_OPTIONS)
        ),
        ",",
    )
    suffix = F.when(F.col("is_last"), F.when(has_samples, "]}").otherwise("}"))
    return F.concat_ws(
        "", F.when(F.col("block") == 0, prefix).otherwise(","), samples_json, suffix
    )


def encode_responses(
    exchanges: DataFrame,
    forecasts: DataFrame,
    horizon: int,
    part_bytes: int = RESPONSE_PART_BYTES,
) -> DataFrame:
    """Build one JSON ``response`` per parseable request. Instances without a forecast are encoded as ``null``.

    ``forecasts`` is the output of ``models.stored_recurrent.answer_requests``. Row size is limited, so responses
    larger than about ``part_bytes`` are split across rows, which must be concatenated in ``part_no`` order.
    """
    instance_keys = ["file_id", "instance_no"]
    prediction_fragments = forecasts.select(
        *instance_keys,
        "block",
        "is_last",
        _prediction_json_fragment(horizon).alias("text"),
    )
    requested_instances = exchanges.filter(F.isnotnull("instances")).select(
        "file_id",
        F.array_size("instances").alias("count"),
        F.posexplode_outer("instances").alias("instance_no", "_"),
    )
    # Force a sort-merge join: Spark estimates the forecasts' size from the much smaller requests and would broadcast them.
    joined = requested_instances.join(
        prediction_fragments.hint("merge"), instance_keys, "left"
    ).fillna({"block": 0, "is_last": True})

    instance_no = F.coalesce("instance_no", F.lit(0))
    prefix = F.when(
        F.col("block") == 0, F.when(instance_no == 0, '{"predictions":[').otherwise(",")
    )
    prediction = F.when(F.isnotnull("instance_no"), F.coalesce("text", F.lit("null")))
    suffix = F.when(F.col("is_last") & (instance_no >= F.col("count") - 1), "]}")
    response_fragments = joined.select(
        *instance_keys,
        "block",
        F.concat_ws("", prefix, prediction, suffix).alias("text"),
    )

    hot_keys = detect_hot_keys(
        forecasts, ["file_id"], F.array_size("samples") + horizon
    )
    order = SeriesOrder(["file_id"], ["instance_no", "block"], hot_keys)
    with_offsets = with_running_aggregates(
        response_fragments,
        order,
        {"offset": (SUM, F.octet_length("text"))},
        inclusive=False,
    )
    part_no = integer_divide(F.coalesce("offset", F.lit(0)), part_bytes).alias(
        "part_no"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*order.order, "text")))[
        "text"
    ]
    return with_offsets.groupBy("file_id", part_no).agg(
        F.array_join(sorted_fragments, "").alias("response")
    )
