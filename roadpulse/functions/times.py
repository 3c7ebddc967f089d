"""Sensor timestamp parsing, formatting and UTC arithmetic, independent of the session time zone.

A *slot* is a fixed-width time bucket indexed from the Unix epoch: with a width of one hour,
slot 0 is the first hour of 1970.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 local time with up to nine fractional digits. A cast alone would also accept "2026".
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def parse_event_time(text: Column, clock_zone: str = "Z") -> Column:
    """Parse an ISO-8601 local timestamp in time zone ``clock_zone``, truncated to microseconds.

    Return null for other formats and for invalid dates or times, such as 30 February.
    """
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        concat(text, lit(clock_zone)).try_cast("timestamp"),
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601 in UTC, without trailing zeros in fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def slot_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the slot containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def ceil_slot_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the first slot that starts at or after ``timestamp``."""
    return -floor_div(-unix_micros(timestamp), to_micros(width))


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp of ``slot``."""
    return timestamp_micros(slot.cast("bigint") * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its slot."""
    return slot_start(slot_index(timestamp, width), width)


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by the exact duration ``offset``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(slot_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(slot_index(timestamp, HOUR), lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5
