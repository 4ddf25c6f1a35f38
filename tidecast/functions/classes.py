"""Column expressions for classifier logits, stored as arrays indexed by class number.

Softmax calculations subtract the maximum logit before exponentiating to avoid overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.arrays import all_finite, let
from tidecast.functions.values import ColumnOrName, as_column

_ASCII_SPACE = r"[ \t\n\x0B\f\r]+"


def has_valid_logits(logits: ColumnOrName) -> Column:
    """Return true if the array is non-empty and all logits are finite."""
    return (F.array_size(logits) > 0) & all_finite(logits)


def is_valid_label(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return true if the label is a valid index into ``logits``."""
    return as_column(label).between(0, F.array_size(logits) - 1)


def predicted_class(logits: ColumnOrName) -> Column:
    """Return the argmax of the logits, breaking ties by lowest class number."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def _softmax_denominator(logits: ColumnOrName) -> Column:
    return let(
        F.array_max(logits),
        lambda max_logit: F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        ),
    )


def softmax_loss(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the cross-entropy loss: the negative natural log of the label's softmax probability."""
    return (
        F.array_max(logits) - F.get(logits, label) + F.log(_softmax_denominator(logits))
    )


def likeliest_classes(logits: ColumnOrName, k: int) -> Column:
    """Return the top ``k`` classes as ``array<struct<class_no, probability>>``, breaking ties by lowest class number."""
    entries = F.transform(
        logits, lambda x, i: F.struct((-x).alias("negated"), i.alias("class_no"))
    )
    softmax_terms = F.struct(
        F.array_max(logits).alias("highest"),
        _softmax_denominator(logits).alias("total"),
    )

    def to_prediction(entry: Column, terms: Column) -> Column:
        probability = F.exp(-entry["negated"] - terms["highest"]) / terms["total"]
        return F.struct(
            entry["class_no"].alias("class_no"), probability.alias("probability")
        )

    top_k = F.slice(F.sort_array(entries), 1, k)
    return let(
        softmax_terms,
        lambda terms: F.transform(top_k, lambda entry: to_prediction(entry, terms)),
    )


def class_name(line: ColumnOrName) -> Column:
    """Extract the class name from a label dictionary line by dropping the leading code and normalizing whitespace."""
    words = F.array_remove(F.split(line, _ASCII_SPACE), "")
    return F.array_join(F.filter(words, lambda _, i: i > 0), " ")
