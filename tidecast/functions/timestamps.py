"""Parsing and arithmetic for timezone-naive (``timestamp_ntz``) timestamps.

Several built-ins (``date_trunc``, ``date_format``, ``timestampdiff``) convert these timestamps through the
session time zone, which shifts them around DST transitions. Nothing here depends on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.functions.values import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
TWO_HOURS = timedelta(hours=2)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS_PATTERN = "(?::[0-5][0-9])"


def parse_timestamp(
    date: ColumnOrName,
    time: ColumnOrName,
    day_first: bool = False,
    seconds_optional: bool = False,
) -> Column:
    """Parse a ``yyyy-MM-dd`` (or ``d/M/yyyy``) date and an ``HH:mm:ss`` time into a timestamp.

    Returns NULL unless both match their format exactly and form a valid date and time.
    """
    raw_text = iso_text = F.concat(date, F.lit(" "), time)
    if day_first:
        day = F.substring_index(date, "/", 1)
        month = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
        year = F.substring_index(date, "/", -1)
        iso_text = F.concat(F.concat_ws("-", year, month, day), F.lit(" "), time)
    date_pattern = _DAY_FIRST_PATTERN if day_first else _YEAR_FIRST_PATTERN
    time_pattern = (
        _HOUR_MINUTE_PATTERN + _SECONDS_PATTERN + ("?" if seconds_optional else "")
    )
    return F.when(
        raw_text.rlike(rf"\A{date_pattern} {time_pattern}\z"),
        iso_text.try_cast("timestamp_ntz"),
    )


def parse_datetime(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string, returning NULL for any other input."""
    pattern = rf"\A{_YEAR_FIRST_PATTERN} {_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_datetime(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(ts).cast("string"), ".", 1)


def timestamp_literal(value: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def shift(ts: ColumnOrName, steps: ColumnOrName | int, freq: timedelta) -> Column:
    """Shift ``ts`` forward by ``steps`` periods of ``freq``."""
    n_periods = F.lit(as_column(steps)).cast("bigint")
    return F.timestamp_add("MICROSECOND", n_periods * (freq // MICROSECOND), ts)


def periods_between(start: ColumnOrName, end: ColumnOrName, freq: timedelta) -> Column:
    """Return the number of whole ``freq`` periods from ``start`` to ``end``, rounding toward zero."""
    return integer_divide(as_column(end) - as_column(start), F.lit(freq))


def since_epoch(ts: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` periods since the Unix epoch."""
    return periods_between(timestamp_literal(EPOCH), ts, unit)


def bucket_start(ts: ColumnOrName, freq: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the start of the tumbling window containing ``ts``. Selecting it drops rows where ``ts`` is NULL."""
    offset = (origin - EPOCH) % freq
    window_duration, start_time = (
        f"{delta // MICROSECOND} microseconds" for delta in (freq, offset)
    )
    return F.window(ts, window_duration, startTime=start_time)["start"]
