"""Dashboard figures over gold: ordered series, snapshots, the latest row and headline figures.

Every report is per symbol.  Ordered outputs carry an explicit ``pos``
column instead of relying on row order, so they stay meaningful after a
shuffle or a write.  Top-k reports use ``row_number() <= k``, which Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.formatting import grouped_2dp, money, money_or_placeholder, percent, plain_2dp


def _position(keys: Sequence[str], newest_first: bool):
    order = F.desc("trade_date") if newest_first else F.asc("trade_date")
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order))


def gold_history(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """All gold rows with ``pos``, 1 for each symbol's newest day."""
    return gold.withColumn("pos", _position(keys, newest_first=True))


def latest_days(gold: DataFrame, k: int = 5, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Date and mean price of each symbol's ``k`` newest gold days, ``pos`` 1 for the newest."""
    ranked = gold.select(*keys, "trade_date", "avg_price", _position(keys, newest_first=True).alias("pos"))
    return ranked.where(F.col("pos") <= k)


def with_chart_time(series: DataFrame) -> DataFrame:
    """Add ``chart_time``, the day as a zone-less midnight timestamp, for a time axis."""
    return series.withColumn("chart_time", F.col("trade_date").cast("timestamp_ntz"))


def price_series(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Date and mean price, ``pos`` 1 for each symbol's oldest day; NULL prices stay."""
    return gold.select(*keys, "trade_date", "avg_price", _position(keys, newest_first=False).alias("pos"))


def trend_series(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Date and moving average without days lacking one, ``pos`` counted over the kept days."""
    kept = gold.where(F.col("rolling_7d_avg").isNotNull())
    return kept.select(*keys, "trade_date", "rolling_7d_avg", _position(keys, newest_first=False).alias("pos"))


def volatility_series(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Date and volatility percentage of every gold row, NULLs kept."""
    return gold.select(*keys, "trade_date", "daily_volatility_pct")


def chart_points(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """All charted series as points on a time axis; only the trend leaves out days without a value."""
    series = {"Daily Avg": "avg_price", "7D Trend": "rolling_7d_avg", "Volatility Trend": "daily_volatility_pct"}
    points = F.explode(F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("value")) for name, c in series.items()]))
    rows = with_chart_time(gold).select(*keys, "chart_time", points.alias("point")).select(*keys, "point.series", "chart_time", "point.value")
    return rows.where((F.col("series") != "7D Trend") | F.col("value").isNotNull())


def oldest_snapshot(gold: DataFrame, k: int = 10, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each symbol's ``k`` oldest gold days, ``pos`` 1 for the latest of them."""
    oldest = gold.withColumn("_age", _position(keys, newest_first=False)).where(F.col("_age") <= k)
    return oldest.select(
        *keys, "trade_date", "avg_price", "rolling_7d_avg", _position(keys, newest_first=True).alias("pos")
    )


def latest_row(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The gold row with the greatest trade_date of each symbol."""
    ranked = gold.withColumn("_pos", _position(keys, newest_first=True))
    return ranked.where(F.col("_pos") == 1).drop("_pos")


def _headline(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest row per symbol with the previous row's values and the day count, in one window pass."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("trade_date"))
    whole = Window.partitionBy(*keys)
    ranked = gold.select(
        *keys,
        "trade_date",
        "avg_price",
        "rolling_7d_avg",
        "daily_volatility_pct",
        F.row_number().over(newest_first).alias("_pos"),
        F.lead("trade_date").over(newest_first).alias("_prev_date"),
        F.lead("avg_price").over(newest_first).alias("_prev_price"),
        F.lead("daily_volatility_pct").over(newest_first).alias("_prev_vol"),
        F.count(F.lit(1)).over(whole).alias("days"),
    )
    has_prev = F.col("_prev_date").isNotNull()
    return ranked.where(F.col("_pos") == 1).select(
        *keys,
        "trade_date",
        "avg_price",
        "rolling_7d_avg",
        "daily_volatility_pct",
        F.when(has_prev, F.col("avg_price") - F.col("_prev_price")).otherwise(F.lit(0.0)).alias("price_change"),
        F.when(has_prev, F.col("daily_volatility_pct") - F.col("_prev_vol")).otherwise(F.lit(0.0)).alias("volatility_change"),
        F.col("days").cast("long").alias("days"),
    )


def latest_vs_previous(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Change of mean price and volatility from the previous gold day to the newest; 0 with one day."""
    return _headline(gold, keys).select(*keys, "trade_date", "price_change", "volatility_change")


def kpi_summary(gold: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Headline figures per symbol: latest price and change, moving average, volatility and change, days."""
    return _headline(gold, keys).select(
        *keys,
        "trade_date",
        F.col("avg_price").alias("price"),
        "price_change",
        F.col("rolling_7d_avg").alias("moving_avg"),
        F.col("daily_volatility_pct").alias("volatility"),
        "volatility_change",
        "days",
    )


def kpi_labels(kpis: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Display text of the headline figures; a missing moving average reads 'Calculating...'."""
    return kpis.select(
        *keys,
        money(F.col("price")).alias("price_label"),
        grouped_2dp(F.col("price_change")).alias("change_label"),
        money_or_placeholder(F.col("moving_avg")).alias("avg_label"),
        percent(F.col("volatility")).alias("vol_label"),
        percent(F.col("volatility_change")).alias("vol_change_label"),
        F.concat(F.col("days").cast("string"), F.lit(" Days")).alias("days_label"),
    )


def snapshot_labels(snapshot: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Two-decimal text cells of the historical snapshot, without separators."""
    return snapshot.select(
        *keys,
        "pos",
        "trade_date",
        plain_2dp(F.col("avg_price")).alias("avg_text"),
        plain_2dp(F.col("rolling_7d_avg")).alias("avg7_text"),
    )
