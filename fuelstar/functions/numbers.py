"""Exact decimal parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point and fraction. No blanks, exponents, NaN or '_'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def half_even_ratio(numerator: Column, denominator: Column, places: int, result_type: str) -> Column:
    """numerator / denominator rounded half to even to ``places`` decimals, computed exactly.

    Both inputs must be whole numbers. The scaled quotient is split into an exact
    integer part and remainder, so no intermediate rounding can turn a value just
    above a tie into a tie. A zero or null denominator gives null.
    """
    num = (numerator.cast("decimal(38,0)") * F.lit(10**places)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    mag = F.abs(num)
    remainder = F.pmod(mag, den)
    quotient = ((mag - remainder) / den).cast("decimal(38,0)")
    twice = remainder * F.lit(2)
    bump = F.when((twice > den) | ((twice == den) & (F.pmod(quotient, F.lit(2)) == 1)), 1).otherwise(0)
    hundredths = (quotient + bump).cast("decimal(38,0)")
    signed = F.when(num < 0, -hundredths).otherwise(hundredths)
    return F.when(den != 0, (signed / F.lit(10**places)).cast(result_type))


def round_half_away(value: Column) -> Column:
    """Round to a whole number, ties away from zero (100.5 to 101, -100.5 to -101)."""
    return F.round(value, 0)
