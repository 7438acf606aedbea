"""Strict number parsing. A plain cast would also accept formats such as `46d` or `0x1p3`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.text import extract_full_match

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Exclude a sign before "nan" from the capture group, because the cast does not accept it.
_DOUBLE = rf"(?i:(?:[+-](?=nan))?({_DECIMAL}|[+-]?inf(?:inity)?|nan))"


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number, `nan`, `inf` or `infinity` as a double; otherwise return null."""
    return extract_full_match(text, _DOUBLE).try_cast("double")


def parse_long(text: Column | str) -> Column:
    """Parse a decimal as a long, truncating toward zero; return null if invalid or on overflow."""
    number = extract_full_match(text, f"({_DECIMAL})").try_cast("double")
    return F.when(number < 2.0**63, number.try_cast("long"))


def is_finite(number: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def round_half_away_from_zero(number: Column) -> Column:
    """Round a double to the nearest whole number, with ties away from zero and no negative zero.

    Equivalent to `round(number)`, but avoids its per-row BigDecimal conversion.
    """
    rounded_half_even = F.rint(number)
    is_tie = F.abs(number - rounded_half_even) == 0.5
    return F.when(is_tie, number + F.signum(number) / 2).otherwise(
        rounded_half_even + 0.0
    )


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )
