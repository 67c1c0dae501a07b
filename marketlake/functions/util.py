"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The double itself when finite, else null (NaN and both infinities)."""
    c = as_column(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
