"""Jobs that classify plants from four numeric features."""

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.arrays import all_finite
from tidecast.functions.values import finite, is_finite, parse_number
from tidecast.models.dense_classifier import fit_dense_classifier, score_rows
from tidecast.models.tree import (
    PartitionedTree,
    Tree,
    fit_capped_trees,
    fit_partitioned_tree,
    fit_tree,
    open_tree,
    parse_leaf_cap,
    score_tree,
)
from tidecast.operators.prepare import with_column_computed_once
from tidecast.operators.splits import sample_blocks
from tidecast.session import checkpoint_to_shared_folder, create_local_dataframe
from tidecast.sources.delimited import parse_labeled, parse_unlabeled, write_predictions
from tidecast.sources.feeds import landed_files, read_landed_feed, spread_files
from tidecast.sources.labels import read_label_dictionary
from tidecast.sources.lines import text_to_lines, explode_lines
from tidecast.sources.tables import read_table
from tidecast.sources.workspace import Location, open_workspace

FEATURE_COLUMNS = ("x1", "x2", "x3", "x4")
ACCEPTED_CONTENT_TYPE = "text/csv"
OK = 200
BAD_REQUEST = 400
UNSUPPORTED_MEDIA_TYPE = 415


def with_features(df: DataFrame) -> DataFrame:
    """Assemble the feature columns into a ``features`` array, with NULL for missing or non-finite values."""
    return df.withColumn("features", F.array(*map(finite, FEATURE_COLUMNS))).drop(
        *FEATURE_COLUMNS
    )


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "feature_rows")
    for feature in FEATURE_COLUMNS:
        df = df.filter(is_finite(feature))
    return with_features(df)


def load_stored_tree(spark: SparkSession, data_dir: str) -> tuple[Tree, Column]:
    """Load and validate ``plant_tree``, and return it with a map from its leaf classes to class names."""
    tree = Tree.from_table(
        read_table(spark, data_dir, "model_weights"), "plant_tree", len(FEATURE_COLUMNS)
    )
    labels_df = read_label_dictionary(spark, data_dir, "plant").filter(
        F.col("class_no").isin(set(tree.leaf_classes.tolist()))
    )
    class_names = F.create_map(
        *(F.lit(value) for row in labels_df.collect() for value in row)
    )
    return tree, class_names.cast("map<int, string>")


def block_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the last 10 of every 50 rows for test predictions, excluding the final sampled row."""
    sample_df = sample_blocks(read_table(spark, data_dir, "feature_rows"), "row_id")
    return with_features(sample_df).select("row_id", "position", "label", "features")


def payload_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score CSV requests with the stored tree, returning an HTTP ``status`` and one prediction per line.

    Each request is processed within a single row, which preserves line order without a shuffle. Writes
    ``responses`` (one text file per accepted request) and ``refused``.
    """
    workspace = open_workspace(spark, output, "payload_scoring")
    tree, class_names = load_stored_tree(spark, data_dir)
    lines = F.array_remove(text_to_lines(F.col("content")), "")
    records = F.transform(
        lines,
        lambda line: F.transform(F.split(line, ","), lambda field: parse_number(field)),
    )
    requests_df = with_column_computed_once(
        spread_files(landed_files(spark, data_dir, "payload")), "records", records
    )

    is_valid = F.forall(
        "records",
        lambda record: (F.array_size(record) == tree.n_features) & all_finite(record),
    )
    status = (
        F.when(
            ~F.col("content_type").eqNullSafe(ACCEPTED_CONTENT_TYPE),
            UNSUPPORTED_MEDIA_TYPE,
        )
        .when((F.array_size("records") > 0) & is_valid, OK)
        .otherwise(BAD_REQUEST)
    )
    is_accepted = F.col("status") == OK
    predictions = F.transform(
        "records", lambda record: F.try_element_at(class_names, tree.expression(record))
    )
    responses_df = checkpoint_to_shared_folder(
        requests_df.withColumn("status", status).select(
            "file_id",
            "status",
            F.when(is_accepted, F.array_size("records"))
            .otherwise(0)
            .alias("n_records"),
            F.when(is_accepted, F.array_join(predictions, "\n", "")).alias("response"),
        )
    )
    with (workspace / "responses").new_version() as folder:
        responses_df.filter(is_accepted).select(
            "file_id", "response"
        ).write.partitionBy("file_id").text(folder.path)
    (workspace / "refused").store(
        responses_df.filter(~is_accepted).select("file_id", "status")
    )
    return responses_df.withColumn("response", F.concat("response", F.lit("\n")))


def train_tree(
    lines_df: DataFrame, workspace: Location, hyperparameter_file: str | None = None
) -> Tree | PartitionedTree:
    """Training entry point: fit a decision tree on labeled CSV lines, save it and return the reloaded model.

    The JSON hyperparameter file may set ``max_leaf_nodes`` as a string. Writes ``malformed`` lines and the ``model``.
    """
    hyperparameters = (
        json.loads(Location(workspace.spark, hyperparameter_file).read_bytes())
        if hyperparameter_file
        else {}
    )
    max_leaf_nodes = (
        None
        if hyperparameters.get("max_leaf_nodes") is None
        else parse_leaf_cap(hyperparameters["max_leaf_nodes"])
    )
    train_df, malformed_df = parse_labeled(
        lines_df, len(FEATURE_COLUMNS), complete=True
    )
    (workspace / "malformed").store(malformed_df)
    train_df = checkpoint_to_shared_folder(train_df.select("label", "features"))
    tree = (
        fit_partitioned_tree(train_df, len(FEATURE_COLUMNS))
        if max_leaf_nodes is None
        else fit_tree(train_df, len(FEATURE_COLUMNS), max_leaf_nodes)
    )
    tree.save(workspace / "model")
    return open_tree(workspace / "model")


def score_files(
    lines_df: DataFrame, model_location: Location, workspace: Location
) -> None:
    """Score unlabeled files with a saved tree. Writes ``predictions``: one line per input line, blank if invalid."""
    scored_df = score_tree(parse_unlabeled(lines_df), open_tree(model_location)).drop(
        "features"
    )
    write_predictions(
        checkpoint_to_shared_folder(scored_df),
        ["file_path", "line_no"],
        "predicted",
        workspace / "predictions",
    )


def tree_training_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hyperparameter_file: str | None = None,
) -> DataFrame:
    """Fit a tree on the labeled files with ``train_tree``, and score every complete feature row."""
    workspace = open_workspace(spark, output, "tree_training_from_files")
    lines_df = read_landed_feed(spark, data_dir, "labeled", required=True)
    tree = train_tree(lines_df, workspace, hyperparameter_file)
    return score_tree(_read_complete_rows(spark, data_dir), tree).select(
        "row_id", "label", "predicted"
    )


def tree_leaf_cap_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    caps: Sequence[str] = ("2", "4", "8", "16", "32"),
) -> DataFrame:
    """Compare training accuracy across the ``max_leaf_nodes`` values in ``caps``. Writes ``trees/<cap>``."""
    workspace = open_workspace(spark, output, "tree_leaf_cap_search")
    caps = sorted(set(map(parse_leaf_cap, caps)))
    train_df = _read_complete_rows(spark, data_dir).dropna(subset=["label"])
    results = []
    for cap, (tree, n_rows, accuracy) in zip(
        caps, fit_capped_trees(train_df, len(FEATURE_COLUMNS), caps)
    ):
        tree.save(workspace / "trees" / str(cap))
        n_leaves = len(tree.leaf_classes)
        results.append(
            {
                "max_leaf_nodes": cap,
                "n_rows": n_rows,
                "n_leaves": n_leaves,
                "accuracy": accuracy,
            }
        )
    return create_local_dataframe(
        spark,
        results,
        "max_leaf_nodes int, n_rows bigint, n_leaves int, accuracy double",
    )


def dense_feature_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a dense network on the labeled files and score every complete feature row with it.

    Uses the same data as ``tree_training_from_files``, for comparison. Writes ``model`` in MLlib format.
    """
    workspace = open_workspace(spark, output, "dense_feature_classifier")
    files_df = landed_files(spark, data_dir, "labeled").select(
        "file_id", "file_path", "content"
    )
    train_df, _ = parse_labeled(
        explode_lines(files_df), len(FEATURE_COLUMNS), complete=True
    )
    with (workspace / "model").new_version() as folder:
        fit_dense_classifier(
            checkpoint_to_shared_folder(train_df.select("label", "features")),
            len(FEATURE_COLUMNS),
        ).save(folder.path)
    scored_df = score_rows(
        _read_complete_rows(spark, data_dir), PipelineModel.load(folder.path)
    )
    return scored_df.select("row_id", "label", "predicted")
