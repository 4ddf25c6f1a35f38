"""Streaming inference on feature rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.models.tree import Tree, score_tree
from tidecast.plans.plants import load_stored_tree, with_features
from tidecast.sources.tables import read_table_stream
from tidecast.sources.workspace import Location, open_workspace
from tidecast.streaming.sinks import append_to_table, await_all

PREDICTION_SCHEMA = "row_id bigint, class_no int, class_name string"


def start_feature_scoring(
    feature_rows: DataFrame,
    tree: Tree,
    class_names: Column,
    workspace: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless query that appends each row's class and its name in ``class_names`` to ``predictions``."""
    scored = score_tree(with_features(feature_rows), tree)
    predictions = scored.select(
        "row_id",
        "class_no",
        F.try_element_at(class_names, "class_no").alias("class_name"),
    )
    return append_to_table(predictions, workspace, "predictions", interval)


def stream_feature_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score feature rows with the stored tree as they arrive. Rows with a missing feature get a null class."""
    workspace = open_workspace(spark, output, "stream_feature_scoring")
    tree, class_names = load_stored_tree(spark, data_dir)
    await_all(
        [
            start_feature_scoring(
                read_table_stream(spark, data_dir, "feature_rows"),
                tree,
                class_names,
                workspace,
            )
        ]
    )
    return spark.read.schema(PREDICTION_SCHEMA).parquet(
        (workspace / "predictions").path
    )
