"""Guarded arithmetic: a zero divisor gives NULL instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_percent(high: Column, low: Column, mean: Column) -> Column:
    """(high - low) / mean * 100 as a double; NULL when mean is 0 or any operand is NULL."""
    spread = (high - low).cast("double")
    return F.try_divide(spread, F.nullif(mean.cast("double"), F.lit(0.0))) * F.lit(100.0)
