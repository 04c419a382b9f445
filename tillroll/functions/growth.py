"""Growth of a revenue total against the one before it, as percentage text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_text(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` as text such as ``12.50%``.

    NULL when the previous total is NULL or zero. The value is computed
    exactly and rounded half away from zero to hundredths of a percent.
    Decimal division in Spark rounds the quotient to a fixed scale before any
    later rounding sees it, which can flip the last digit, so the rounding is
    done in whole cents with exact integer arithmetic instead: with
    ``a`` and ``b`` the totals in cents, the magnitude in hundredths of a
    percent is ``(20000 * |a - b| + |b|) div (2 * |b|)``.
    """
    a = (current * 100).cast("decimal(38,0)")
    b = (previous * 100).cast("decimal(38,0)")
    numer = F.abs(a - b) * F.lit(20000) + F.abs(b)
    denom = F.abs(b) * F.lit(2)
    hundredths = ((numer - numer % denom) / denom).cast("decimal(38,0)")
    magnitude = (hundredths / F.lit(100)).cast("decimal(38,2)").cast("string")
    negative = (F.signum(a - b) * F.signum(b) < 0) & (hundredths != 0)
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), magnitude, F.lit("%"))
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast("string")).otherwise(text)
