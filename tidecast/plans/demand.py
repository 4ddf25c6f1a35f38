"""Build forecasting input records of daily demand per supplier from order line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.timestamps import DAY, shift
from tidecast.functions.values import finite
from tidecast.operators.grid import aggregate_buckets
from tidecast.operators.records import join_covariates, pack_series
from tidecast.sources.record_files import read_records, write_records
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import open_workspace

SUPPLIER_KEYS = ["supplier_id"]


def supplier_demand_records(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = 7
) -> DataFrame:
    """Write each supplier's daily shipped quantity as a record with covariates, and return the written records.

    The category is the supplier's nation. The features are the supplier's ordered quantity and the total order count,
    both lagged by ``horizon`` days so that they are known over the forecast horizon. Writes ``records`` as JSON Lines,
    ``incomplete_lines`` and ``without_category`` (series with no category).
    """
    workspace = open_workspace(spark, output, "supplier_demand_records")
    raw_line_items = read_table(spark, data_dir, "lineitem")
    (workspace / "incomplete_lines").store(
        raw_line_items.filter(F.isnull("l_suppkey") | F.isnull("l_shipdate"))
    )
    line_items = raw_line_items.filter(F.isnotnull("l_suppkey")).select(
        F.col("l_suppkey").alias("supplier_id"),
        F.col("l_orderkey").alias("o_orderkey"),
        F.col("l_shipdate").alias("ts"),
        finite("l_quantity").alias("quantity"),
    )
    daily_shipped = aggregate_buckets(
        line_items, SUPPLIER_KEYS, DAY, {"quantity": F.sum("quantity")}
    )
    demand = pack_series(
        daily_shipped, SUPPLIER_KEYS, ["quantity"], DAY, fill=0.0
    ).drop("measure")

    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", shift("o_orderdate", horizon, DAY).alias("ts")
    )
    order_lines = line_items.drop("ts").join(orders, "o_orderkey")
    daily_ordered = aggregate_buckets(
        order_lines, SUPPLIER_KEYS, DAY, {"ordered": F.sum("quantity")}
    )
    daily_order_counts = aggregate_buckets(orders, [], DAY, {"n_orders": F.count("*")})
    nations = read_table(spark, data_dir, "supplier").toDF("supplier_id", "cat")
    records = join_covariates(
        demand,
        SUPPLIER_KEYS,
        DAY,
        horizon,
        nations,
        daily_ordered,
        daily_order_counts,
        fill=0.0,
    )

    with (workspace / "records").new_version() as version_dir:
        write_records(records, version_dir.path)
    written_records = read_records(spark, version_dir.path, "supplier_id bigint").drop(
        "start_ts"
    )
    (workspace / "without_category").store(
        written_records.filter(F.isnull("cat")).select(*SUPPLIER_KEYS)
    )
    return written_records
