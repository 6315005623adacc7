"""Timestamp arithmetic with microsecond precision, independent of the session time zone.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert a TIMESTAMP_NTZ using the session
time zone, which shifts values that fall in a daylight-saving gap. These functions use intervals instead.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    left,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    trim,
    unix_micros,
    when,
)

from fillgauge.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000
NANOS_PER_MICROSECOND = 1_000
NANOS_PER_SECOND = 1_000_000_000

# The origin precedes all real timestamps, so offsets are never negative. It is also an even number of days
# before the Unix epoch, so half-even rounding to any width that divides a day is the same from either.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# ISO 8601 without a time zone; the time of day, seconds and fractional seconds are optional.
_ISO_LOCAL_TIME = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
# ISO 8601 with a required time of day, followed by Z or a UTC offset.
ISO_ZONED_TIME = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)? ?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _interval_since_origin(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp) - expr(_ORIGIN)


def _require_day_divisor(width: timedelta) -> None:
    if width <= timedelta(0) or DAY % width:
        raise ValueError(
            f"A clock interval must divide a day evenly, but {width} does not"
        )


def to_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    seconds = interval.cast("long")
    fraction = interval - seconds * lit(SECOND)
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return to_micros(as_column(end) - as_column(start))


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``. ``width`` must be a whole number of seconds."""
    if width < SECOND or width % SECOND:
        raise ValueError(
            f"A slice must last a whole number of seconds, but {width} does not"
        )
    return floor(_interval_since_origin(timestamp).cast("long") / (width // SECOND))


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return expr(_ORIGIN) + as_column(bucket_index) * lit(width)


def floor_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``width``."""
    _require_day_divisor(width)
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def ceil_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``width``."""
    return floor_time(as_column(timestamp) + lit(width - MICROSECOND), width)


def offset_to_nearest_multiple(value: Column, step: int) -> Column:
    """Return the offset from an integer to the nearest multiple of ``step``, using half-even rounding."""
    remainder = pmod(value, lit(2 * step))
    target = (
        when(remainder <= step // 2, 0)
        .when(remainder < 2 * step - step // 2, step)
        .otherwise(2 * step)
    )
    return target - remainder


def round_time(timestamp: ColumnOrName, width: timedelta = SECOND) -> Column:
    """Round to the nearest multiple of ``width``, with ties to even: 01.5 and 02.5 both round to second 02.

    The result keeps the type of ``timestamp``, either TIMESTAMP_LTZ or TIMESTAMP_NTZ.
    """
    _require_day_divisor(width)
    offset_micros = offset_to_nearest_multiple(
        to_micros(_interval_since_origin(timestamp)), width // MICROSECOND
    )
    return as_column(timestamp) + offset_micros * lit(MICROSECOND)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of ``timestamp``."""
    return as_column(timestamp).cast("date")


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``F.lit(day)`` uses a Java class that rejects or shifts the outlier dates in dirty data."""
    return lit(day and day.isoformat()).cast("date")


def intraday_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the zero-based index of the bucket containing ``timestamp``, counted from midnight."""
    _require_day_divisor(width)
    return (time_bucket_index(timestamp, width) % (DAY // width)).cast("int")


def floor_nanos_to_timestamp(nanos: ColumnOrName) -> Column:
    """Floor epoch nanoseconds to a microsecond timestamp. Uses integer division because a double would lose precision."""
    floored_nanos = as_column(nanos) - pmod(nanos, lit(NANOS_PER_MICROSECOND))
    micros = call_function("div", floored_nanos, lit(NANOS_PER_MICROSECOND))
    return expr(_EPOCH) + micros * lit(MICROSECOND)


def nanos_to_timestamp_tie_safe(nanos: ColumnOrName) -> Column:
    """Like :func:`floor_nanos_to_timestamp`, but avoid false half-second ties: 02.500000001 becomes 02.500001."""
    nanos_past_half = pmod(nanos, lit(NANOS_PER_SECOND)) - NANOS_PER_SECOND // 2
    adjustment = when(
        nanos_past_half.between(1, NANOS_PER_MICROSECOND - 1), NANOS_PER_MICROSECOND
    ).otherwise(0)
    return floor_nanos_to_timestamp(as_column(nanos) + adjustment)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + unix_micros(timestamp) * lit(MICROSECOND)


def from_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP_LTZ; the inverse of :func:`to_utc_ntz`."""
    return timestamp_micros(micros_between(expr(_EPOCH), timestamp))


def has_timezone_field(pattern: str) -> bool:
    """Return whether a Spark datetime pattern contains a time zone or offset field."""
    return bool(re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)))


def parse_timestamp(
    text: ColumnOrName, pattern: str | None = None, zoned: bool = False
) -> Column:
    """Parse a string in ISO 8601 format or a Spark datetime ``pattern``, truncating to microseconds.

    The result is timezone-aware if the pattern has a zone field or, for ISO strings, if ``zoned`` is set. Null
    and blank strings return null. Any other unparseable string fails the job, as does an ISO string that
    does not match ``zoned``, because Spark would silently drop its time zone or assume one.
    """
    trimmed = trim(text)
    if pattern:
        parse = to_timestamp_ltz if has_timezone_field(pattern) else to_timestamp_ntz
        parsed = parse(trimmed, lit(pattern))
    elif zoned:
        # Spark only parses a time zone if the seconds field is present.
        with_seconds = regexp_replace(trimmed, r"^(.{16})(?!:)", "$1:00")
        parsed = when(trimmed.rlike(ISO_ZONED_TIME), with_seconds.try_cast("timestamp"))
    else:
        parsed = when(trimmed.rlike(_ISO_LOCAL_TIME), trimmed.try_cast("timestamp_ntz"))
    expected_format = pattern or f"ISO text {'with' if zoned else 'without'} a zone"
    parse_error = raise_error(
        concat(lit("Malformed time: "), trimmed, lit(f" is not {expected_format}"))
    )
    return when(trimmed != "", coalesce(parsed, parse_error))


def parse_local_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Extract the date from a string accepted by :func:`parse_timestamp`, without time zone conversion."""
    trimmed = trim(text)
    local_value = (
        to_timestamp_ntz(trimmed, lit(pattern))
        if pattern
        else left(trimmed, lit(len("yyyy-MM-dd")))
    )
    return when(trimmed != "", calendar_date(local_value))
