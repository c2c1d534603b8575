"""Daily rollup of bars, the silver high-water mark and the new-days filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.schemas import NO_MARK, SILVER_COLUMNS


def daily_rollup(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    ts: str = "Timestamp",
    day: str | None = None,
) -> DataFrame:
    """One row per key and calendar day of ``ts``: high, low, unweighted mean close, total volume.

    NULLs are ignored and an all-NULL measure is NULL; rows without a time are
    skipped.  The mean is the exact decimal sum as a double divided by the
    count, so it does not depend on summation order.  ``day`` names a column
    that already holds the calendar day (a partition column), which lets the
    scan prune by day and skips recomputing it.
    """
    day_col = F.col(day) if day else F.to_date(F.col(ts))
    return (
        bars.where(F.col(ts).isNotNull())
        .groupBy(*keys, day_col.alias("trade_date"))
        .agg(
            F.max("High").alias("daily_high"),
            F.min("Low").alias("daily_low"),
            F.try_divide(F.sum("Close").cast("double"), F.count("Close")).alias("avg_price"),
            F.sum("Volume").cast("decimal(38,8)").alias("total_volume"),
        )
        .select(*keys, *[c for c in SILVER_COLUMNS if c not in keys])
    )


def day_sums(bars: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "Timestamp") -> DataFrame:
    """Per key and calendar day, what :func:`daily_rollup` is made of, in a form that adds up over sets of bars."""
    return (
        bars.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(F.col(ts)).alias("trade_date"))
        .agg(
            F.max("High").alias("daily_high"),
            F.min("Low").alias("daily_low"),
            F.sum("Close").cast("decimal(38,8)").alias("close_sum"),
            F.count("Close").alias("closes"),
            F.sum("Volume").cast("decimal(38,8)").alias("volume_sum"),
        )
    )


def summary_of_sums(sums: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The daily summaries that :func:`daily_rollup` gives for all bars behind some day sums together."""
    return sums.groupBy(*keys, "trade_date").agg(
        F.max("daily_high").alias("daily_high"),
        F.min("daily_low").alias("daily_low"),
        F.try_divide(F.sum("close_sum").cast("double"), F.sum("closes")).alias("avg_price"),
        F.sum("volume_sum").cast("decimal(38,8)").alias("total_volume"),
    )


def high_water_mark(silver: DataFrame, bars: DataFrame | None = None, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Latest summarised day per key, or 1900-01-01 for keys that only appear in ``bars``."""
    marks = silver.groupBy(*keys).agg(F.max("trade_date").alias("_latest"))
    if bars is not None:
        marks = marks.join(bars.select(*keys).distinct(), list(keys), "full")
    return marks.select(*keys, F.coalesce("_latest", F.lit(NO_MARK).cast("date")).alias("mark"))


def new_days_filter(bars: DataFrame, marks: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "Timestamp") -> DataFrame:
    """Bars whose calendar day is strictly after their key's mark (1900-01-01 when it has none).

    There is no upper bound, and bars on the mark day itself are left out, so
    late bars for a summarised day never reach silver.
    """
    joined = bars.join(marks, list(keys), "left")
    mark = F.coalesce(F.col("mark"), F.lit(NO_MARK).cast("date"))
    return joined.where(F.col(ts).isNotNull() & (F.to_date(F.col(ts)) > mark)).select(*bars.columns)
