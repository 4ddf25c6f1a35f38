"""Jobs that process vectors: logged outputs of hosted classifiers, and embeddings.

Log rows are deduplicated. A score is valid if it has logits and all of them are finite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions import arrays
from tidecast.functions.values import integer_divide
from tidecast.operators import classification
from tidecast.sources.labels import read_label_dictionary
from tidecast.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def top_five_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five classes and their probabilities for each inference request."""
    return classification.top_k_classes(
        _read_scores(spark, data_dir), "score_id", 5, has_copies=True
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy over the requests whose label is one of its classes."""
    return classification.accuracy(_read_scores(spark, data_dir), ["model"], "score_id")


def classifier_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean softmax cross-entropy per classifier and true class."""
    return classification.cross_entropy(
        _read_scores(spark, data_dir), ["model", "label"], "score_id"
    )


def named_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per classifier, with class names from the label dictionaries."""
    counts_df = classification.confusion_counts(
        _read_scores(spark, data_dir), ["model", "dataset"], "score_id"
    )
    name_cols = {"label": "label_name", "predicted": "predicted_name"}
    return classification.decode_labels(
        counts_df, read_label_dictionary(spark, data_dir), name_cols
    )


def vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each finite embedding into halves, x and y, and apply element-wise operations and reductions."""
    size = F.array_size("embedding")
    values = F.col("embedding").cast("array<double>")
    half = integer_divide(size, 2)
    vectors_df = read_table(spark, data_dir, "embeddings").filter(
        (size >= 6) & arrays.all_finite("embedding")
    )
    halves_df = vectors_df.withColumns(
        {
            "x": arrays.slice_from(values, 0, half),
            "y": arrays.slice_from(values, half, half),
        }
    )
    return halves_df.select(
        "vec_id",
        arrays.multiply("x", "y").alias("product"),
        arrays.exponential("x").alias("exponential"),
        arrays.dot("x", "y").alias("dot"),
        arrays.norm("x").alias("norm"),
        arrays.total("x").alias("total"),
        arrays.slice_from("y", 1, 2).alias("middle"),
        arrays.fill_range("y", 0, 2, 4.0).alias("patched"),
    )
