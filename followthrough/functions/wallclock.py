"""Wall-clock (`timestamp_ntz`) arithmetic that is independent of the session time zone.

`timestamp_diff` and `date_trunc` are deliberately avoided: both convert through the session time zone and
are off by an hour around its DST transitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit

from followthrough.functions.common import ColumnLike, as_column

UNIX_EPOCH = datetime(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def elapsed(start: ColumnLike, end: ColumnLike, unit: timedelta = SECOND) -> Column:
    """Return the signed, unrounded duration from `start` to `end`, in `unit`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / unit.total_seconds()


def elapsed_rounded(start: ColumnLike, end: ColumnLike, unit: timedelta) -> Column:
    """Return the signed duration from `start` to `end` in whole minutes or hours, rounding half away from zero."""
    # Half a minute or hour is a whole number of seconds, so truncating to seconds does not affect rounding.
    seconds = (as_column(end) - as_column(start)).cast("long")
    return F.round(seconds / unit.total_seconds()).cast("long")


def try_cast_int(duration: ColumnLike) -> Column:
    """Cast a rounded duration to int for output, returning null on overflow (beyond about 4,000 years in minutes).

    Rules and medians use the duration before this cast.
    """
    return as_column(duration).try_cast("int")


def tick(timestamp: ColumnLike, interval: timedelta = SECOND) -> Column:
    """Return the index of the fixed-length interval containing the timestamp, counted from `datetime.min`."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("long")
    return floor(seconds / interval.total_seconds())


def tick_start(index: ColumnLike, interval: timedelta = SECOND) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return timestamp_ntz_literal(datetime.min) + lit(interval) * as_column(index)


def next_tick(timestamp: ColumnLike, interval: timedelta) -> Column:
    """Return the index of the first interval that starts at or after the timestamp."""
    return tick(as_column(timestamp) - MICROSECOND, interval) + 1


def truncate_to_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return tick_start(tick(timestamp, HOUR), HOUR)


def is_on_the_hour(timestamp: ColumnLike) -> Column:
    """Return whether the minutes, seconds and fractional seconds are all zero."""
    return as_column(timestamp) == truncate_to_hour(timestamp)


def is_outside_hours(hour: ColumnLike, hour_range: tuple[int, int]) -> Column:
    """Return whether an hour of the day is outside the half-open range [start, end)."""
    start_hour, end_hour = hour_range
    return ~as_column(hour).between(start_hour, end_hour - 1)
