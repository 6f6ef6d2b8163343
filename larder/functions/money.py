"""Exact money arithmetic with rounding half away from zero.

Amounts stay decimal until the last step and are cast to double only in the
output. Ratios (average tickets, percentages, growth) are rounded with integer
arithmetic, ``sign(n) * ((2|n| + |d|) div 2|d|)``, so that no intermediate
decimal scale can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_money(amount: Column, digits: int = 2) -> Column:
    """Round a decimal amount half away from zero and return it as double."""
    return F.round(amount, digits).cast("double")


def cents(amount: Column) -> Column:
    """A decimal(.,2) amount as an exact whole number of hundredths."""
    return (amount * F.lit(100)).cast(_WIDE)


def div_round(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer; null when the denominator is 0 or null."""
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    a = (F.lit(2) * F.abs(n) + F.abs(d)).cast(_WIDE)
    b = (F.lit(2) * F.abs(d)).cast(_WIDE)
    # a - (a mod b) is an exact multiple of b, so the division below is exact.
    magnitude = ((a - a % b) / b).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(F.when(n == 0, F.lit(0).cast(_WIDE)).otherwise(signed))


def hundredths_to_double(hundredths: Column) -> Column:
    """An integer count of hundredths as a double value (12345 -> 123.45)."""
    return hundredths.cast("double") / F.lit(100.0)


def ratio_2dp(numerator_hundredths: Column, denominator: Column) -> Column:
    """(numerator / denominator) rounded to 2 decimals, where the numerator is already in hundredths."""
    return hundredths_to_double(div_round(numerator_hundredths, denominator))


def mean_money(sum_amount: Column, count: Column) -> Column:
    """Mean of money amounts (sum / count) rounded to cents, half away from zero."""
    return ratio_2dp(cents(sum_amount), count)


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded to 2 decimals, half away from zero; null for a zero whole."""
    return ratio_2dp(part.cast(_WIDE) * F.lit(10000), whole)
