"""Money arithmetic. Revenue is summed exactly as decimals and rounded once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places; as a double."""
    return F.round(col, 2).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, scale_by: int = 1) -> Column:
    """``scale_by * numerator / denominator`` rounded half away from zero to 2
    places, as a double; NULL when the denominator is 0 or NULL.

    The hundredths are found by whole division, as a decimal quotient would
    already be rounded before it is rounded to 2 places."""
    twice = F.abs(numerator.cast("decimal(28,4)")) * F.lit(200 * scale_by)
    base = F.abs(denominator.cast("decimal(28,4)"))
    total, unit = twice + base, F.when(base != 0, base * 2)
    hundredths = F.round((total - total % unit) / unit, 0)
    return (F.signum(numerator) * F.signum(denominator) * hundredths.cast("double") / 100).cast("double")


def year_month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_index(ym: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text, for month differences."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")
