"""Arithmetic on array columns. Indices are zero-based."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.values import ColumnOrName, as_column, finite, is_finite


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element when it is referenced inside a lambda.
    """
    return F.transform(F.array(value), func)[0]


def index_range(length: ColumnOrName) -> Column:
    """Return the array ``[0, 1, ..., length - 1]``."""
    length = as_column(length)
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())


def slice_from(
    values: ColumnOrName, start: Column | int, length: Column | int
) -> Column:
    """Return up to ``length`` elements starting at index ``start``."""
    return F.slice(values, F.lit(start + 1).cast("int"), F.lit(length).cast("int"))


def slice_before(values: ColumnOrName, end: Column, length: int) -> Column:
    """Return up to ``length`` elements ending at index ``end`` (exclusive)."""
    slice_length = F.least(end, F.lit(length))
    return slice_from(values, end - slice_length, slice_length)


def fill_range(values: ColumnOrName, start: int, length: int, value: float) -> Column:
    """Replace ``length`` elements starting at index ``start`` with ``value``."""
    return F.transform(
        values,
        lambda x, i: F.when(i.between(start, start + length - 1), value).otherwise(x),
    )


def fill_non_finite(values: ColumnOrName, default: float | None = None) -> Column:
    """Replace NULL, NaN and infinite elements with ``default``."""
    return F.transform(values, lambda x: finite(x, default))


def all_finite(values: ColumnOrName) -> Column:
    """Return true if no element is NULL, NaN or infinite."""
    return F.forall(values, lambda x: is_finite(x).eqNullSafe(True))


def total(values: ColumnOrName) -> Column:
    """Return the sum of the elements, or NULL if any element is NULL."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean_abs(values: ColumnOrName) -> Column:
    """Return the mean absolute value of the finite elements, or NULL if there are none."""
    finite_values = F.filter(values, lambda x: is_finite(x))
    return let(
        finite_values,
        lambda xs: F.try_divide(
            total(F.transform(xs, lambda x: F.abs(x))), F.array_size(xs)
        ),
    )


def multiply(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the element-wise product."""
    return F.zip_with(x, y, lambda a, b: a * b)


def exponential(values: ColumnOrName) -> Column:
    """Return the element-wise exponential."""
    return F.transform(values, lambda x: F.exp(x))


def dot(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the dot product."""
    return total(multiply(x, y))


def norm(values: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(values, values))


def interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    """Linearly interpolate at a fractional ``rank`` between the values at the adjacent integer ranks."""
    return lower + (upper - lower) * (rank - F.floor(rank))


def sorted_quantiles(sorted_values: ColumnOrName, levels: Sequence[float]) -> Column:
    """Return one linearly interpolated quantile per level from an ascending array, or NULL if it is empty."""
    count = F.array_size(sorted_values)

    def compute_quantile(level: Column) -> Column:
        rank = level * (count - 1)
        lower, upper = (
            F.get(sorted_values, round_fn(rank).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, rank)

    return F.when(
        count > 0,
        F.transform(F.lit([float(level) for level in levels]), compute_quantile),
    )
