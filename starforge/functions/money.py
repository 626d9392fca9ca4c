"""Exact sums and means over double columns.

Amounts and distances are stored as doubles with two decimals. Summing doubles
depends on the order of addition, so totals would change with partitioning.
These helpers cast to a fixed-point decimal first, sum exactly, and only turn
the result into a double at the end. The decimal is wide (38 digits, 2 after
the point) so that even absurd values take part in the sum instead of falling
out; Spark's sum buffer is a wide decimal either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def fixed(col: Column | str, decimal_type: str = CENTS) -> Column:
    """The value as a fixed-point decimal (NULL if it does not fit)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.try_cast(decimal_type)


def exact_sum(col: Column | str, decimal_type: str = CENTS) -> Column:
    """Exact sum of the non-NULL values, as double; NULL when there are none."""
    return F.sum(fixed(col, decimal_type)).cast("double")


def exact_mean(col: Column | str, decimal_type: str = CENTS) -> Column:
    """Exact sum divided by the count of non-NULL values; NULL when there are none."""
    col = F.col(col) if isinstance(col, str) else col
    return F.try_divide(exact_sum(col, decimal_type), F.count(col).cast("double"))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def normalize_zero(col: Column | str) -> Column:
    """Turn -0.0 into 0.0 so that both spellings of zero are one value."""
    col = F.col(col) if isinstance(col, str) else col
    return col + F.lit(0.0)
