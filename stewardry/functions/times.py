"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` first convert these values to the session time zone, which
shifts them around daylight-saving transitions. The expressions here are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, to_date, trunc, when

# A midnight earlier than any real date. Used as the origin for time buckets and as a sentinel for an unbounded start.
MIN_TIMESTAMP = "0000-01-01 00:00:00"

MICROSECOND = timedelta(microseconds=1)

# Matches exactly yyyy-MM-dd HH:mm:ss. Rejects year 0, which is not a valid calendar year.
STRICT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss; return null for anything else."""
    return when(text.rlike(STRICT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    return call_function("div", end - start, lit(unit))


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return _whole_units_between(start, end, MICROSECOND) / (
        timedelta(minutes=1) / MICROSECOND
    )


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return _whole_units_between(timestamp_ntz_literal(MIN_TIMESTAMP), timestamp, width)


def slot_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_ntz_literal(MIN_TIMESTAMP) + lit(width) * bucket_index


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week that contains ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")


def to_date_string(timestamp: Column | str) -> Column:
    """Return the date as a string. Dates are passed to Python as strings because it has no dates before year 1."""
    return to_date(timestamp).cast("string")
