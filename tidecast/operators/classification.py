"""Classifier evaluation on rows with a ``logits`` array and a ground-truth ``label``.

Logs contain duplicate rows. Each row is reduced to a few values first, so that deduplication (by ``row_id``)
shuffles those values instead of the full logits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.classes import (
    is_valid_label,
    has_valid_logits,
    likeliest_classes,
    predicted_class,
    softmax_loss,
)


def top_k_classes(
    scores: DataFrame, row_id: str, k: int = 5, has_copies: bool = False
) -> DataFrame:
    """Return the top ``k`` classes per row with valid logits: 1-based ``rank``, ``class_no`` and ``probability``."""
    top_k = scores.filter(has_valid_logits("logits")).select(
        row_id, likeliest_classes("logits", k).alias("best")
    )
    if has_copies:
        top_k = top_k.distinct()
    # The array is never empty; posexplode_outer stops Spark from recomputing it for an emptiness check.
    ranked = top_k.select(row_id, F.posexplode_outer("best").alias("position", "class"))
    return ranked.select(row_id, (F.col("position") + 1).alias("rank"), "class.*")


def accuracy(scores: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Compute the total, valid and correct row counts per group, and the accuracy over the valid rows."""
    is_valid = has_valid_logits("logits") & is_valid_label("logits", "label")
    is_correct = F.when(is_valid, predicted_class("logits") == F.col("label")).alias(
        "correct"
    )
    return (
        scores.select(row_id, *keys, is_correct)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_scores"),
            F.count("correct").alias("n_judged"),
            F.count_if("correct").alias("n_correct"),
            F.try_divide(F.count_if("correct"), F.count("correct")).alias("accuracy"),
        )
    )


def cross_entropy(scores: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Compute the valid row count (``n_judged``) and mean softmax cross-entropy for each group with valid rows."""
    valid_scores = scores.filter(
        is_valid_label("logits", "label") & has_valid_logits("logits")
    )
    losses = valid_scores.select(
        row_id, *keys, softmax_loss("logits", "label").alias("loss")
    ).distinct()
    return losses.groupBy(*keys).agg(
        F.count("*").alias("n_judged"), F.avg("loss").alias("mean_loss")
    )


def confusion_counts(scores: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Count labelled rows with valid logits (``n``) per group, ``label`` and ``predicted`` class."""
    labelled = scores.filter(F.isnotnull("label") & has_valid_logits("logits"))
    predictions = labelled.select(
        row_id, *keys, "label", predicted_class("logits").alias("predicted")
    ).distinct()
    return predictions.groupBy(*keys, "label", "predicted").agg(F.count("*").alias("n"))


def decode_labels(
    df: DataFrame, label_lookup: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add class names according to ``column_mapping: {class column: name column}``. Unknown classes get NULL.

    ``label_lookup`` has ``class_no`` and ``class_name``. Any other columns, such as ``dataset``, are
    additional join keys; see ``sources.labels``.
    """
    extra_keys = [
        column
        for column in label_lookup.columns
        if column not in ("class_no", "class_name")
    ]
    for class_column, name_column in column_mapping.items():
        lookup = label_lookup.withColumnsRenamed(
            {"class_no": class_column, "class_name": name_column}
        )
        df = df.join(lookup, [*extra_keys, class_column], "left").select(
            *df.columns, name_column
        )
    return df
