"""Read trade bars and meter readings, parsing their date and time strings into a ``ts`` timestamp column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.timestamps import parse_timestamp
from tidecast.operators.prepare import cast_measures, with_column_computed_once
from tidecast.sources.tables import MEASURES, read_table
from tidecast.sources.workspace import Location


def bar_timestamp() -> Column:
    """Parse a bar's timestamp, returning NULL if its date or time is invalid."""
    return parse_timestamp("trade_date", "trade_time", seconds_optional=True)


def split_valid_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into those with a valid ``ts`` (non-finite prices set to NULL) and unmodified invalid rows."""
    valid, invalid = _split_by_valid_timestamp(
        with_column_computed_once(bars, "ts", bar_timestamp())
    )
    return cast_measures(valid, ["start_price"]), invalid


def reading_time() -> Column:
    """Parse a reading's timestamp, returning NULL if its date or time is invalid."""
    return parse_timestamp("reading_date", "reading_time", day_first=True)


def split_valid_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those with a valid ``ts`` (non-finite measures set to NULL) and unmodified invalid rows."""
    valid, invalid = _split_by_valid_timestamp(
        with_column_computed_once(readings, "ts", reading_time())
    )
    return cast_measures(valid, MEASURES), invalid


def _split_by_valid_timestamp(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.isnotnull("ts")), df.filter(F.isnull("ts")).drop("ts")


def read_bars(
    spark: SparkSession, data_dir: str, quarantine: Location | None = None
) -> DataFrame:
    """Read valid trade bars. Invalid rows are written to ``quarantine``, if given."""
    valid, invalid = split_valid_bars(read_table(spark, data_dir, "trade_bars"))
    if quarantine:
        quarantine.store(invalid)
    return valid


def read_readings(
    spark: SparkSession, data_dir: str, quarantine: Location | None = None
) -> DataFrame:
    """Read valid meter readings. Invalid rows are written to ``quarantine``, if given."""
    valid, invalid = split_valid_readings(read_table(spark, data_dir, "meter_readings"))
    if quarantine:
        quarantine.store(invalid)
    return valid
