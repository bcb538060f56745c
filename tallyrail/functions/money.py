"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum the amounts to the cent, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def subtract_exact(minuend: str, subtrahend: str) -> Column:
    """Return the exact difference between two totals."""
    return (F.col(minuend) - F.col(subtrahend)).cast(TOTAL_TYPE)
