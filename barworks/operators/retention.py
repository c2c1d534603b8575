"""Retention: bars older than a fixed span before a given instant expire."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def retention_cutoff(as_of: dt.datetime, days: int = 30) -> dt.datetime:
    """The oldest bar time that is kept: ``as_of`` minus ``days``."""
    return as_of - dt.timedelta(days=days)


def kept_by_retention(ts: Column, as_of: dt.datetime, days: int = 30) -> Column:
    """True for rows that survive: a NULL time, or a time not earlier than the cutoff."""
    cutoff = F.lit(retention_cutoff(as_of, days).isoformat(sep=" ")).cast("timestamp_ntz")
    return ts.isNull() | (ts >= cutoff)


def retention_prune(bronze: DataFrame, as_of: dt.datetime, days: int = 30, ts: str = "Timestamp") -> DataFrame:
    """Bronze without rows strictly older than ``as_of - days``; rows exactly at the cutoff stay."""
    return bronze.where(kept_by_retention(F.col(ts), as_of, days))
