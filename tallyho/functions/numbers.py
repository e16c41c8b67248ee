"""Ratios and rounding.

Reports round halves away from zero on the decimal value a person reads, not on the
binary double: 1.005 rounds to 1.01. Doubles are therefore taken to a 12-place decimal
first and rounded there.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round a double half away from zero to ``places`` decimals; returns a double."""
    return F.round(c.cast("decimal(38,12)"), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL instead of an error."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double (multiplying first), NULL for a zero denominator."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def money(cents: Column) -> Column:
    """An exact amount in hundredths (an integer sum) as decimal(38,2)."""
    return (cents.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)")
