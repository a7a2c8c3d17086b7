"""UTC arithmetic on epoch milliseconds, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# First and last millisecond of the years 1 to 9999.
MIN_CALENDAR_MILLIS = -62_135_596_800_000
MAX_CALENDAR_MILLIS = 253_402_300_799_999

# Timestamps are 64-bit microseconds, about +/-292,000 years. Reserve one year of headroom for window bounds.
MAX_TIMESTAMP_MILLIS = 2**63 // 1000 - 366 * DAY

_MILLIS_PER_UNIT = {
    "millisecond": 1,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}

# Smaller values fall before March 1973 when read as milliseconds, so they are most likely epoch seconds.
MIN_PLAUSIBLE_MILLIS = 100_000_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def duration_millis(duration: str) -> int:
    """Parse a duration such as ``'1 minute 30 seconds'`` into milliseconds."""
    parts = re.findall(rf"([0-9.]+)\s+({'|'.join(_MILLIS_PER_UNIT)})", duration.lower())
    if not parts:
        raise ValueError(f"Expected a duration such as '30 seconds', not {duration!r}")
    return round(sum(float(amount) * _MILLIS_PER_UNIT[unit] for amount, unit in parts))


def is_in_calendar_range(millis: Column | str) -> Column:
    """Return whether epoch milliseconds fall in the years 1 to 9999, or null for null input."""
    return _to_column(millis).between(MIN_CALENDAR_MILLIS, MAX_CALENDAR_MILLIS)


def is_in_timestamp_range(millis: Column | str) -> Column:
    """Return whether epoch milliseconds fall in the supported timestamp range, or null for null input."""
    return _to_column(millis).between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.when(is_in_timestamp_range(millis), F.timestamp_millis(millis))


def floor_to_multiple(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return _to_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY).cast("int"))


def utc_hour(millis: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.pmod(floor_div(millis, HOUR), F.lit(24)).cast("int")


def format_utc_time(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``HH:mm:ss`` in UTC, or return null if outside the timestamp range."""
    minute, second = (
        F.pmod(floor_div(millis, unit), F.lit(60)) for unit in (MINUTE, SECOND)
    )
    return F.when(
        is_in_timestamp_range(millis),
        F.format_string("%02d:%02d:%02d", utc_hour(millis), minute, second),
    )
