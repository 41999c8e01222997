"""Functions for UTC timestamps stored as `timestamp_ntz`.

All functions are independent of the session time zone. Invalid values become null
instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.numbers import floor_div

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000


def _micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def _from_ticks(ticks: Column, ticks_per_second: int) -> Column:
    in_range = ticks.between(
        MIN_EPOCH_SECONDS * ticks_per_second,
        (MAX_EPOCH_SECONDS + 1) * ticks_per_second - 1,
    )
    return F.when(
        in_range,
        _micros_to_timestamp(
            ticks.cast("long") * (_MICROS_PER_SECOND // ticks_per_second)
        ),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return _from_ticks(seconds, 1)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return _from_ticks(millis, 1000)


def second_of_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to the second."""
    return from_epoch_seconds(floor_div(millis, 1000))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounded down to the microsecond."""
    return _micros_to_timestamp(floor_div(nanos, 1000))


def to_epoch_micros(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch microseconds."""
    seconds = (time - F.expr(_EPOCH)).cast("interval second").cast("decimal(20,6)")
    return (seconds * _MICROS_PER_SECOND).cast("long")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch seconds, rounded down."""
    return floor_div(to_epoch_micros(time), _MICROS_PER_SECOND)


def to_instant(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only type that watermarks accept."""
    return F.timestamp_micros(to_epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`."""
    return _micros_to_timestamp(F.unix_micros(instant))


def current_utc_second() -> Column:
    """Return the query start time in UTC, truncated to the second."""
    return from_epoch_seconds(F.unix_seconds(F.current_timestamp()))


def parse_time(text: Column, separator: str = " ") -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` with a space or 'T' as `separator`; return null for anything else.

    The regex validates the format and the cast validates the date. This is cheaper than a date formatter
    that throws on every invalid value.
    """
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def date_key(year: Column, month: Column, day: Column) -> Column:
    """Build an integer date key in yyyyMMdd format."""
    return year.cast("long") * 10000 + month.cast("long") * 100 + day


def minute_label(time: Column) -> Column:
    """Format a timestamp as a chart label like 'Jan-05 09:07'.

    Built from individual fields because `date_format` shifts times that fall in the session time zone's DST gap.
    """
    return F.format_string(
        "%s-%02d %02d:%02d",
        F.monthname(time),
        F.day(time),
        F.hour(time),
        F.minute(time),
    )
