"""Exact money arithmetic.

Money stays ``decimal(18,2)`` end to end.  Averages and percentages are rounded
half up (away from zero) exactly once, on integers, so the result does not
depend on the scale Spark picks for a decimal division or on binary floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """Decimal amount with two places -> exact integer cents (bigint)."""
    return (_col(amount) * F.lit(100)).cast("decimal(38,0)").cast("long")


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact on longs."""
    return F.call_function("div", numerator, denominator)


def half_up_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Round ``numerator / denominator`` half away from zero, both integers."""
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    magnitude = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den == 0, F.lit(None).cast("long")).otherwise(
        F.signum(num).cast("long") * magnitude
    )


def money_average(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to cents, as ``decimal(18,2)``.

    ``total`` is a decimal sum with two places and ``count`` a row count; the
    division is done on integer cents, so it is exact at any volume.  Null when
    the total is null or the count is zero.
    """
    cents = half_up_div(to_cents(total), count)
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def money_round(amount: Column | str) -> Column:
    """Cast a decimal money value to ``decimal(18,2)`` (half up if wider)."""
    return F.round(_col(amount), 2).cast(MONEY)


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, as a double."""
    hundredths = half_up_div(_col(part).cast("long") * 10000, whole)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("double")
