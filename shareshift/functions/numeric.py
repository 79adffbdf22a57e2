"""Percentages, rounding and means whose results don't depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    nullifzero,
    rint,
    try_divide,
    when,
)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(numerator * 100.0, denominator)


def round2(expression: str) -> Column:
    """Round a SQL expression to two decimals in floating-point arithmetic, half away from zero.

    ``round(x, 2)`` instead rounds the decimal representation through a slow ``BigDecimal``. For 23 of
    4,000 votes it gives a share of 0.58, while the published figure is 0.57. Adding zero normalizes ``-0.0``.
    """
    return expr(round2_sql(expression))


def round2_sql(expression: str) -> str:
    scaled = f"(({expression}) * 100D)"
    return f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled})) / 100D + 0D"


def rounded_difference(later: str, earlier: str) -> Column:
    """Subtract two columns of two-decimal values, rounding away floating-point error."""
    return expr(rounded_difference_sql(later, earlier))


def rounded_difference_sql(later: str, earlier: str) -> str:
    return f"rint(({later} - {earlier}) * 100D) / 100D"


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to integer hundredths for exact arithmetic."""
    return rint(value * 100.0).cast("bigint")


def exact_mean(value: Column) -> Column:
    """Aggregate two-decimal values into their mean, rounded to two decimals, half away from zero."""
    total = F.sum(to_hundredths(value))
    n = nullifzero(count(value))
    rounding_offset = when(total < 0, -n).otherwise(n)
    return call_function("div", total * 2 + rounding_offset, n * 2) / 100.0


def sum_where(condition: Column, value: Column | str) -> Column:
    """Return the sum of ``value`` over rows matching ``condition``, or null if none match."""
    return F.sum(when(condition, col(value) if isinstance(value, str) else value))


def max_where(condition: Column, value: Column | str) -> Column:
    """Return the maximum of ``value`` over rows matching ``condition``, or null if none match."""
    return F.max(when(condition, col(value) if isinstance(value, str) else value))
