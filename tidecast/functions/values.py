"""Column helpers for handling missing values and parsing numbers.

The library always represents a missing value as NULL. Spark's aggregates skip NULL but propagate NaN, so NaN and
infinite values are converted to NULL on ingestion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning any other value unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, returning NULL for NULL. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName, default: float | None = None) -> Column:
    """Return the value if it is finite, otherwise ``default``."""
    return F.when(is_finite(value), as_column(value)).otherwise(default)


def is_whole(value: ColumnOrName) -> Column:
    """Check whether a double has no fractional part."""
    return F.rint(value) == as_column(value)


def parse_number(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, returning NULL for any other input.

    A plain cast would also accept ' 1', 'NaN' or '1d'.
    """
    return F.when(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning NULL if it is malformed or overflows 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean of the finite values, or NULL if there are none."""
    weight = as_column(weight)
    return F.try_divide(
        F.sum(finite(value) * weight), F.sum(F.when(is_finite(value), weight))
    )
