"""Convert logged wall-clock timestamps to a customer's time zone.

Time zones are passed as literals. Spark resolves a literal zone once but resolves a zone column per row,
which is about ten times slower.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_utc_timestamp,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from followthrough.functions.common import ColumnLike, as_column
from followthrough.functions.wallclock import (
    DAY,
    HOUR,
    SECOND,
    UNIX_EPOCH,
    tick,
    tick_start,
)

_UNIX_EPOCH_TICK = (UNIX_EPOCH - datetime.min) // SECOND
_LARGEST_CLOCK_CHANGE = 2 * HOUR


def as_utc_timestamp(timestamp: ColumnLike) -> Column:
    """Interpret a wall-clock time as a whole-second UTC `timestamp`, the type zone functions and watermarks require."""
    return timestamp_seconds(tick(timestamp) - _UNIX_EPOCH_TICK)


def local_to_utc(timestamp: ColumnLike, zone: str) -> Column:
    """Convert a wall-clock time in `zone` to a UTC instant with second precision.

    Ambiguous and nonexistent times at DST transitions resolve to standard time. Spark does this for
    nonexistent times but picks the first occurrence of an ambiguous one, so the offset in effect slightly
    later is used whenever it round-trips to the same local time.
    """
    local_ts = as_utc_timestamp(timestamp)
    later_offset_utc = (
        to_utc_timestamp(local_ts + _LARGEST_CLOCK_CHANGE, zone) - _LARGEST_CLOCK_CHANGE
    )
    round_trips = from_utc_timestamp(later_offset_utc, zone) == local_ts
    return when(round_trips, later_offset_utc).otherwise(
        to_utc_timestamp(local_ts, zone)
    )


def to_local_seconds(instant: ColumnLike, zone: str) -> Column:
    """Convert an instant to local time in `zone`, expressed as a one-second `tick`."""
    return unix_seconds(from_utc_timestamp(instant, zone)) + _UNIX_EPOCH_TICK


def hour_of_day(local_seconds: ColumnLike) -> Column:
    """Extract the hour (0-23) from a one-second `tick`."""
    return (as_column(local_seconds) % (DAY // SECOND) / (HOUR // SECOND)).cast("int")


def next_time_of_day(local_seconds: ColumnLike, hour: int) -> Column:
    """Return the next wall-clock occurrence of `hour`:00 strictly after a one-second `tick`."""
    local_seconds = as_column(local_seconds)
    seconds_since_last = (local_seconds - hour * HOUR // SECOND) % (DAY // SECOND)
    return tick_start(local_seconds - seconds_since_last) + DAY
