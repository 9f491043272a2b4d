"""Integer arithmetic and percentage formatting for the report."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    count,
    lit,
    nullif,
    pmod,
    rint,
    try_divide,
)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result is exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity so that buckets around zero have equal width."""
    return div(dividend - pmod(dividend, lit(divisor)), divisor)


def floor_mean(values: Column) -> Column:
    """Aggregate non-negative integers to their mean, rounded down, or to null if there are no values."""
    return div(F.sum(values), nullif(count(values), lit(0)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two decimals, or null if ``total`` is 0.

    Scaling before the division preserves exact ties in floating point.
    """
    return rint(try_divide(part * 10_000, total)) / 100


def format_percent(percentage: Column) -> Column:
    """Format a percentage with one or two decimals, such as ``20.0 %`` or ``33.33 %``."""
    return concat(percentage.cast("string"), lit(" %"))
