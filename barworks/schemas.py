"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

SYMBOL = "symbol"
TS = "Timestamp"
SEQ = "seq"
TRADE_DATE = "trade_date"

PRICE = T.DecimalType(20, 8)
VOLUME = T.DecimalType(28, 8)
TOTAL_VOLUME = T.DecimalType(38, 8)

# The measured columns of a bar, in their stored order.
VALUE_COLUMNS = ("Timestamp", "Open", "High", "Low", "Close", "Volume", "Weighted_Price")
PRICE_COLUMNS = ("Open", "High", "Low", "Close", "Weighted_Price")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Open", PRICE),
        T.StructField("High", PRICE),
        T.StructField("Low", PRICE),
        T.StructField("Close", PRICE),
        T.StructField("Volume", VOLUME),
        T.StructField("Weighted_Price", PRICE),
    ]
)
BAR_COLUMNS = tuple(f.name for f in BAR_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("daily_high", PRICE),
        T.StructField("daily_low", PRICE),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_volume", TOTAL_VOLUME),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
SILVER_KEY = ("symbol", "trade_date")

# What a load adds to a day's summary; the sums of several loads add up to that of all their bars.
DAY_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("daily_high", PRICE),
        T.StructField("daily_low", PRICE),
        T.StructField("close_sum", TOTAL_VOLUME),
        T.StructField("closes", T.LongType()),
        T.StructField("volume_sum", TOTAL_VOLUME),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("rolling_7d_avg", T.DoubleType()),
        T.StructField("daily_volatility_pct", T.DoubleType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

ROSTER_PEOPLE = T.ArrayType(
    T.StructType([T.StructField("craft", T.StringType()), T.StructField("name", T.StringType())])
)

# Sentinel mark for a symbol that has never been summarised.
NO_MARK = "1900-01-01"
