"""Exact decimal arithmetic for averages, ratios and percentages.

Means and ratios are rounded once, half away from zero, from exact integer arithmetic, instead of
averaging doubles or rounding an intermediate decimal a second time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative whole decimals: the remainder is removed first, so
    the decimal division that follows has an exact whole result."""
    return ((a - a % b) / b).cast(_WHOLE)


def round_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, as decimal(38, scale).

    Both operands must be whole numbers. NULL when either is NULL or the denominator is 0.
    """
    n = _col(numerator).cast(_WHOLE)
    d = _col(denominator).cast(_WHOLE)
    factor = 10**scale
    q = _whole_div(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, (signed * unit).cast(f"decimal(38,{scale})"))


def mean_rounded(total, count, scale: int = 2) -> Column:
    """Exact mean of whole numbers given their sum and count, rounded once; NULL when the count is 0."""
    return round_ratio(total, count, scale)


def truncated_div(numerator, denominator) -> Column:
    """Integer quotient truncated toward zero; NULL when the denominator is 0 or NULL."""
    n, d = _col(numerator).cast(_WHOLE), _col(denominator).cast(_WHOLE)
    q = _whole_div(F.abs(n), F.abs(d))
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q).cast("bigint"))


def percent_text(numerator, denominator) -> Column:
    """``numerator x 100 / denominator`` rounded to two places and written with a '%' sign, as in
    '12.50%'; just '%' when either side is NULL or the denominator is 0."""
    pct = round_ratio(_col(numerator).cast(_WHOLE) * F.lit(100), denominator, 2)
    return F.concat_ws("", pct.cast("string"), F.lit("%"))
