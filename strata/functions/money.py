"""Exact money arithmetic.

Revenues carry at most two decimals. Summing them as doubles depends on the
order of addition and rounds ties unpredictably, so sums are taken as decimals
and rounded half away from zero only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def to_cents_decimal(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Aggregate: exact decimal sum of a two-decimal amount."""
    return F.sum(to_cents_decimal(col))


def money(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(col, scale).cast("double")


def round_ratio(num: Column, den: Column, scale: int = 4) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), scale).cast("double")
