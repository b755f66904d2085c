"""Money and ratio expressions.

Money stays exact decimal and is rounded half up to cents; ratios are doubles rounded half
to even. Undefined ratios (null or zero divisor) are null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: Column) -> Column:
    """Round an exact amount to cents, half up."""
    return F.round(col, 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the divisor is zero."""
    d = denominator.cast("double")
    return F.when(d != 0, F.try_divide(numerator.cast("double"), d))


def bround3(col: Column) -> Column:
    """Round a ratio to three places, half to even."""
    return F.bround(col, 3)
