"""Money arithmetic with results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sums run in this decimal type: cents, and room for totals at any scale.
MONEY_SUM_TYPE = "decimal(38,2)"


def r2(x: Column) -> Column:
    """Rounds to cents: x*100 to the nearest integer, halves to even, in double arithmetic."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def exact_sum(x: Column, zero_if_empty: bool = True) -> Column:
    """Sum to the cent, independent of row order; NULLs are ignored.

    With ``zero_if_empty`` a group without values gives 0, otherwise NULL (SQL rules).
    """
    total = F.sum(x.try_cast(MONEY_SUM_TYPE)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total


def exact_mean(x: Column) -> Column:
    """Mean of the non-NULL values from the exact sum; NULL when there are none."""
    return F.try_divide(exact_sum(x, zero_if_empty=False), F.count(x).cast("double"))
