"""Exact money: costs as cents in ``DECIMAL``.

A double cost is taken in its shortest decimal spelling (``29.970000000000002``
reads ``29.97``) and rounded to cents, halves away from zero; Spark's cast from
double to decimal does exactly that.  Sums of cents are then exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
_WIDE_CENTS = "decimal(38,2)"


def to_cents(cost: Column) -> Column:
    """A double amount of money rounded to cents; null when null or out of range."""
    return cost.try_cast(_WIDE_CENTS)


def sum_cents(cost: Column) -> Column:
    """Exact sum of the costs' cents as ``DECIMAL(18,2)``; null when all are null."""
    return F.sum(to_cents(cost)).try_cast(CENTS)


def sum_cents_as_double(cost: Column) -> Column:
    """Exact cent sum returned as a double, for reports that publish doubles."""
    return F.sum(to_cents(cost)).cast("double")
