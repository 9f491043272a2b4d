"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The functions here are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    replace,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Midnight on the first day of the calendar, which is a Monday.
_REFERENCE_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def seconds_since_reference(at: Column) -> Column:
    """Return whole seconds since the reference epoch (a Monday at 00:00), for bucketing by week, day or slot."""
    return seconds_between(expr(_REFERENCE_EPOCH), at)


def add_hours(at: Column, hours: int) -> Column:
    """Add ``hours`` wall-clock hours to a timestamp."""
    return at + make_dt_interval(hours=lit(hours))


def whole_second(at: Column) -> Column:
    """Truncate a timestamp to the second."""
    return expr(_REFERENCE_EPOCH) + seconds_since_reference(at).cast("interval second")


def whole_hour(at: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(at))


def iso_weekday(at: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(at) + 1


def format_time(at: Column) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss``, the format used in message CSV files."""
    return replace(at.cast("string").substr(1, 19), lit("-"), lit("/"))


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy/MM/dd HH:mm:ss``, returning null for other formats and invalid timestamps."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z")
    return when(
        matches_format, replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz")
    )


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds, returning null for invalid input."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z")
    return when(matches_format, text.try_cast("timestamp_ntz"))
