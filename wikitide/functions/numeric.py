"""Exact decimal rounding for averages and shares.

Means and percentages are computed as decimal quotients and rounded half away
from zero to two places, then returned as double.  Dividing ``decimal(20,0)``
values keeps 18 fractional digits, far more than needed to round any quotient
with a denominator below 10^15 correctly, so 1/201 gives 0.00, 201/200 gives
1.01 and -201/200 gives -1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def avg2(col: Column | str) -> Column:
    """Aggregate: exact mean of non-null values rounded to 2 places; NULL if none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.try_divide(_dec(F.sum(c)), _dec(F.count(c))), 2).cast("double")


def pct2(part: Column, whole: Column) -> Column:
    """Row expression: 100 * part / whole rounded to 2 places; NULL if whole is 0."""
    return F.round(F.try_divide(_dec(part) * F.lit(100), _dec(whole)), 2).cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
