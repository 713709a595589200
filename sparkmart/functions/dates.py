"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Matches e.g. '11/9/2019 1:05:00 PM'. Spark's parser alone also accepts year 0 and padded fields.
_TIMESTAMP_12H_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]\z"
_TIMESTAMP_12H_FORMAT = "M/d/yyyy h:mm:ss a X"


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def days_until(day: Column | str, end_date: date) -> Column:
    """Return the number of days from ``day`` to ``end_date``."""
    return F.datediff(F.lit(end_date), day).cast("long")


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, rounded down: 59 minutes count as 0."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR)


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def parse_12h_timestamp(text: Column | str) -> Column:
    """Parse a timezone-naive 'month/day/year h:mm:ss AM' string as UTC; return null if invalid."""
    trimmed = F.trim(text)
    parsed = F.try_to_timestamp(
        F.concat(trimmed, F.lit(" Z")), F.lit(_TIMESTAMP_12H_FORMAT)
    )
    return F.when(trimmed.rlike(_TIMESTAMP_12H_PATTERN), parsed)
