"""Exact ratios and numeric string parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"
_INTEGER = r"\A-?\d+\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER = r"\A\s*([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d{1,9}))?\s*\z"
_LONG_DIGITS = 19


def array_sum(counts: Column | str) -> Column:
    return F.reduce(counts, F.lit(0).cast("long"), lambda total, count: total + count)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or 0.0 if the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(
        numerator.cast("double") / denominator
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a count, rounding half away from zero to a scale-2 decimal (0.00 if the count is 0).

    Uses only integer arithmetic. A double or a limited-scale decimal quotient would be rounded twice,
    which can give the wrong result near a tie.
    """
    # Decimal division is ten times slower, so use it only for numerators that overflow 64 bits.
    as_long = numerator.try_cast("long")
    integer_part = F.coalesce(
        *(
            F.call_function("div", dividend, denominator)
            for dividend in (as_long, numerator)
        )
    )
    remainder = F.coalesce(
        as_long % denominator, (numerator % denominator).cast("long")
    )
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    hundredths = F.call_function(
        "div", 200 * remainder + rounding_offset, 2 * denominator
    ).cast("decimal(3,0)")
    quotient = integer_part + hundredths * F.lit(Decimal("0.01"))
    return F.when(denominator == 0, F.lit(Decimal("0.00"))).otherwise(quotient)


def format_ratio(numerator: Column, denominator: Column) -> Column:
    """Format `rounded_ratio` as a string for the feature store, such as '0.50'."""
    return rounded_ratio(numerator, denominator).cast("string")


def plain_decimal(text: Column) -> Column:
    """Parse a string like '-12' or '0.50' as a double; return null for other forms such as 'NaN', '0,50' or '1e3'."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def whole_part(text: Column) -> Column:
    """Parse decimal or scientific notation, truncating toward zero; return null on invalid input or 64-bit overflow."""
    sign, int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in range(1, 5)
    )
    digits = F.concat(int_digits, frac_digits)
    point_index = F.length(int_digits) + F.coalesce(
        F.nullif(exponent, F.lit("")).try_cast("int"), F.lit(0)
    )
    # Padding to the decimal point's index either truncates the fraction or appends zeros for the exponent.
    truncated = F.rpad(
        digits,
        F.greatest(F.least(point_index, F.length(digits) + _LONG_DIGITS), F.lit(0)),
        "0",
    )
    int_text = F.when(text.rlike(_INTEGER), text).when(
        text.rlike(_NUMBER), F.concat(sign, F.lit("0"), truncated)
    )
    return int_text.try_cast("long")
