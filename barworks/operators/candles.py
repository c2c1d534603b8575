"""Candlesticks: bars summarised by symbol and clock hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.staging import deal


def hourly_candles(bars: DataFrame, order: str = "seq", keys: Sequence[str] = ("symbol",), rows: int = 0) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price of each key's hours that have a bar.

    The hour is that of the bar's own time.  The open comes from its earliest bar and
    the close from its latest; among equal times ``order`` decides.  ``vwap`` is NULL without volume.
    ``rows``, the number of bars if known, spreads many of them over more tasks.
    """
    hour = F.timestamp_add("HOUR", F.hour("Timestamp"), F.to_date("Timestamp").cast("timestamp_ntz"))
    place = F.struct("Timestamp", order)
    traded = F.sum(F.col("Weighted_Price").cast("double") * F.col("Volume").cast("double"))
    timed = bars.where(F.col("Timestamp").isNotNull()).withColumn("hour", hour)
    return (
        (deal(timed, rows, *keys, "hour") if rows else timed)
        .groupBy(*keys, "hour")
        .agg(
            F.min_by("Open", place).alias("open"),
            F.max("High").alias("high"),
            F.min("Low").alias("low"),
            F.max_by("Close", place).alias("close"),
            F.sum("Volume").cast("decimal(38,8)").alias("volume"),
            traded.alias("traded"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select(
            *keys, "hour", "open", "high", "low", "close", "volume", F.try_divide("traded", F.col("volume").cast("double")).alias("vwap"), "bars"
        )
    )
