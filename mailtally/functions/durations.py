"""Thread duration calculations and report formatting. Durations are in whole seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    format_string,
    least,
    lit,
    pmod,
    weekday,
    when,
)

from mailtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    seconds_since_reference,
    seconds_between,
)
from mailtally.functions.numbers import div, floor_div

_WORKING_DAYS = 5
_LABEL_WIDTH = 9


def weekday_count(start: Column, end: Column) -> Column:
    """Count Monday-to-Friday dates from ``start`` (inclusive) to ``end`` (exclusive). Holidays are not excluded."""
    weeks_crossed = div(datediff(end, start) + weekday(start), 7)
    start_offset, end_offset = (
        least(weekday(ts), lit(_WORKING_DAYS)) for ts in (start, end)
    )
    return (weeks_crossed * _WORKING_DAYS + end_offset - start_offset).cast("int")


def weekend_adjusted(start: Column, end: Column) -> Column:
    """Return the duration used in the report: elapsed time with whole days capped at the weekday count.

    This is not business time, and it is not monotonic. Friday 16:00 to Monday 10:00 gives 42 hours,
    but to Monday 16:00 it gives 24. Use ``weekday_seconds`` for the exact weekday duration.
    """
    elapsed = seconds_between(start, end)
    return least(
        elapsed, weekday_count(start, end).cast("bigint") * DAY + elapsed % DAY
    )


def weekday_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, excluding Saturdays and Sundays."""

    def cumulative_weekday_seconds(ts: Column) -> Column:
        seconds = seconds_since_reference(ts)
        workweek_seconds = lit(_WORKING_DAYS * DAY)
        return floor_div(seconds, WEEK) * workweek_seconds + least(
            pmod(seconds, lit(WEEK)), workweek_seconds
        )

    return cumulative_weekday_seconds(end) - cumulative_weekday_seconds(start)


def is_valid_duration(duration: Column, cap_days: int) -> Column:
    """Return whether a duration is included in averages: it must be positive and below the cap."""
    return duration.between(1, cap_days * DAY - 1)


def duration_text(duration: Column) -> Column:
    """Format a duration as ``D days HH:MM:SS`` (``days`` is always plural), or return null for null input."""
    parts = (
        div(duration, DAY),
        div(duration % DAY, HOUR),
        div(duration % HOUR, MINUTE),
        duration % MINUTE,
    )
    return when(duration.isNotNull(), format_string("%d days %02d:%02d:%02d", *parts))


def format_duration(duration: Column) -> Column:
    """The report's short form, such as ``1 days 08 hours``.

    It has a fixed width, so from ten days up it loses the last digit of the hours: 15 days 21 hours
    reads ``15 days 2 hours``. That keeps reports comparable with earlier ones; use the seconds to compute.
    """
    return concat(duration_text(duration).substr(1, _LABEL_WIDTH), lit(" hours"))
