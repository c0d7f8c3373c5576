"""Date helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    divisor_lit = lit(divisor)
    return call_function("div", value - pmod(value, divisor_lit), divisor_lit)


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(
        floor_divide(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_week_start(instant: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: Column) -> Column:
    """Format the timestamp's UTC month as yyyy-MM."""
    return date_format(utc_date(instant), "yyyy-MM")
