"""Rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal form of the value.

    Spark's ``round`` works on the shortest decimal representation of a
    double, so 2.675 rounds to 2.68 as written, not as stored in binary.
    """
    return F.round(c, digits)


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def decimal_mean(c: Column, scale: int = 4) -> Column:
    """Mean of values carrying ``scale`` decimals, summed exactly as decimals.

    Summing as decimals makes the result independent of row order, so a
    rounded mean cannot flip on a tie between runs or partitionings.
    """
    return F.avg(c.cast(f"decimal(18,{scale})"))
