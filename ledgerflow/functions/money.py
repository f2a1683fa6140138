"""Amounts as exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT


def to_cents(amount: Column) -> Column:
    """Amount as ``decimal(12,2)``, rounded half up to cents; null stays null.

    Landed amounts are 32-bit floats (9999.99 is stored as 9999.990234375), so the
    exact decimal is what sums and comparisons should use.
    """
    return F.round(amount.cast("double"), 2).cast(AMOUNT)


def percent_text(rate: Column) -> Column:
    """Rate rounded half up to two decimals followed by '%', null stays null."""
    rounded = F.round(rate.cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.when(rate.isNotNull(), F.concat(rounded.cast("string"), F.lit("%")))
