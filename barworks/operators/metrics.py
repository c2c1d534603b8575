"""Gold metrics over silver: a row-based moving average and the daily volatility ratio.

The windows are keyed by symbol and ordered by day, so each window holds at
most one row per calendar day of one symbol; silver stays small however many
bars feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.arithmetic import range_percent


def rolling_mean(value: Column, keys: Sequence[str] = ("symbol",), rows: int = 7, order: str = "trade_date") -> Column:
    """Mean of the non-NULL values over the current row and up to ``rows - 1`` earlier rows.

    The frame counts rows, not calendar days, so gaps between days are spanned.
    """
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(value).over(frame)


def daily_volatility(silver: DataFrame) -> Column:
    """Daily range as a percentage of the mean price; NULL for a zero or missing operand."""
    return range_percent(silver["daily_high"], silver["daily_low"], silver["avg_price"])


def gold_metrics(silver: DataFrame, keys: Sequence[str] = ("symbol",), rows: int = 7) -> DataFrame:
    """One gold row per silver row: mean price, its moving average and the volatility percentage."""
    return silver.select(
        *keys,
        "trade_date",
        F.col("avg_price").cast("double").alias("avg_price"),
        rolling_mean(F.col("avg_price"), keys, rows).alias("rolling_7d_avg"),
        daily_volatility(silver).alias("daily_volatility_pct"),
    )
