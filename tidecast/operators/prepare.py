"""Selecting, cleaning and reshaping observation tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.timestamps import timestamp_literal
from tidecast.functions.values import finite
from tidecast.operators.skew import lookup_join

WATT_HOURS_PER_KILOWATT_MINUTE = 1000 / 60


def with_column_computed_once(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add a column for an expensive expression, such as text parsing, evaluating it only once per row.

    Spark inlines a plain ``withColumn`` expression into every downstream filter on that column. A generator
    is never inlined, and filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(output_col, F.explode(F.array(expression)))


def cast_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing unparseable and non-finite values with NULL."""
    return df.withColumns(
        {column: finite(F.col(column).try_cast("double")) for column in columns}
    )


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace NULLs in the columns with a constant."""
    return df.withColumns(
        {column: F.coalesce(column, F.lit(value)) for column in columns}
    )


def filter_to_first_value(
    df: DataFrame, keys: Sequence[str], column: str, order_col: str
) -> DataFrame:
    """Keep the rows whose ``column`` equals that of the first row in their group. NULLs never match."""
    first_seen = df.groupBy(*keys, column).agg(F.min(order_col).alias(order_col))
    first_values = first_seen.groupBy(*keys).agg(
        F.min_by(column, order_col).alias(column)
    )
    return lookup_join(
        df, first_values, [*keys, column], [order_col], "left_semi"
    ).select(*df.columns)


def select_series(
    df: DataFrame, key_values: Mapping[str, object], columns: Sequence[str]
) -> DataFrame:
    """Filter to the rows matching ``key_values`` and select ``columns``."""
    for key, value in key_values.items():
        df = df.filter(F.col(key) == F.lit(value))
    return df.select(*columns)


def slice_time(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Filter to the rows between ``start`` and ``end``, inclusive. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(time_col) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(time_col) <= timestamp_literal(end))
    return df


def with_residual(
    df: DataFrame,
    output_col: str,
    total_col: str,
    part_cols: Sequence[str],
    factor: float = WATT_HOURS_PER_KILOWATT_MINUTE,
) -> DataFrame:
    """Add the residual ``total_col * factor - sum(part_cols)``, which is NULL if any input is missing."""
    return df.withColumn(
        output_col,
        reduce(
            lambda acc, part: acc - finite(part), part_cols, finite(total_col) * factor
        ),
    )


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``measures`` to long format, with the source column name in ``measure``. NULL values are kept."""
    return df.unpivot(list(id_cols), list(measures), "measure", value_col)


def to_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    pivot_col: str,
    aliases: Mapping[object, str],
    value_col: str = "value",
) -> DataFrame:
    """Pivot to one row per ``id_cols``, where column ``aliases[k]`` holds the sum for pivot value ``k``.

    Other pivot values are dropped. Conditional sums need one aggregation, whereas ``pivot`` needs two.
    """
    sums = (
        F.sum(F.when(F.col(pivot_col) == F.lit(k), F.col(value_col))).alias(name)
        for k, name in aliases.items()
    )
    return df.filter(F.col(pivot_col).isin(list(aliases))).groupBy(*id_cols).agg(*sums)


def concat_tables(tables: Sequence[DataFrame], ordinal: str | None = None) -> DataFrame:
    """Union tables by column name, keeping duplicates. ``ordinal`` names a column for the source table's index."""
    if ordinal:
        tables = [
            table.withColumn(ordinal, F.lit(index))
            for index, table in enumerate(tables)
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
