"""Rounding and formatting of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_string,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    substring_index,
    try_divide,
    when,
)

_NOISE_DECIMALS = 11


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply banker's rounding, removing floating-point noise so summation order can't affect ties."""
    return bround(bround(value, _NOISE_DECIMALS), decimals)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place; null if ``total`` is 0."""
    return bround(try_divide(part * 100, total), 1)


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest decimal string with no exponent: 3.0, 0.0005, 25000000.0."""
    text = value.cast("string")
    sign = when(value < 0, "-").otherwise("")
    decimal_text = concat(
        sign, _to_plain_decimal(_to_shortest_scientific(F.abs(value)))
    )
    return when(text.contains("E"), decimal_text).otherwise(text)


def _to_shortest_scientific(value: Column) -> Column:
    digits_15, digits_16, digits_17 = (
        format_string(f"%.{n}e", value) for n in (14, 15, 16)
    )
    return (
        when(digits_15.cast("double") == value, digits_15)
        .when(digits_16.cast("double") == value, digits_16)
        .otherwise(digits_17)
    )


def _to_plain_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    point_position = substring_index(scientific, "e", -1).cast("int") + 1
    zero = lit("0")
    fraction_text = concat(lit("0."), repeat(zero, -point_position), digits)
    padded = concat(digits, repeat(zero, point_position + 1 - length(digits)))
    return when(point_position <= 0, fraction_text).otherwise(
        overlay(padded, lit("."), point_position + 1, 0)
    )
