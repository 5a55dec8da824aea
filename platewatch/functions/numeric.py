"""Exact rounded ratios.

Shares and means are exact decimals rounded half away from zero.  Rounding a
double such as 201/200 = 1.00499... would give the wrong answer, so the ratio
a / b is rounded to p places in integer arithmetic as
``sign(a) * ((2*|a|*10^p + b) div (2*b)) / 10^p`` for b > 0, and NULL for b = 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_round(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both inputs are integral (counts, sums of lengths).  The quotient is formed
    from an exact multiple of the divisor, so the double division is exact.
    """
    scale = 10 ** places
    a = _col(num).cast("long")
    b = _col(den).cast("long")
    top = F.abs(a) * F.lit(2 * scale) + b
    bottom = b * F.lit(2)
    quotient = F.round((top - top % bottom) / bottom).cast("long")
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(
        (F.signum(a) * quotient) / F.lit(float(scale)))


def percent_round(part, whole, places: int = 2) -> Column:
    """100 x part / whole, rounded half away from zero."""
    return ratio_round(_col(part).cast("long") * F.lit(100), whole, places)


def ratio_round_sql(num: str, den: str, places: int) -> str:
    """The same rounding as SQL text (DuckDB), for SQL statements used in tests."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {scale} + ({den})) // (2 * ({den}))) "
            f"/ {float(scale)} END)")


def percent_round_sql(part: str, whole: str, places: int = 2) -> str:
    return ratio_round_sql(f"(100 * ({part}))", whole, places)
