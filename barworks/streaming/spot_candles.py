"""Daily candles of live spot prices, kept current as quotes stream in.

The high and low in a quote span 24 hours, so they say little about a calendar day; these
candles come from the spot prices alone.  The stream keeps each symbol-day's aggregate in Spark's state store
and hands changed days to the candle table, where they replace their former rows.  There is no
watermark: a quote counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barworks.plans.quotes import QUOTE_BARS_SQL
from barworks.schemas import PRICE
from barworks.sources.quotes import decode_quotes, quote_bars
from barworks.sources.tables import MonthlyTable, month_of
from barworks.staging import stage
from barworks.streaming.quote_ingest import PAYLOAD_SCHEMA

CANDLE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, PRICE) for c in ("open", "high", "low", "close")]
    + [T.StructField("quotes", T.LongType())]
)


def candle_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, CANDLE_SCHEMA, "trade_month")


def spot_candles(bars: DataFrame) -> DataFrame:
    """Open, high, low and close of each symbol's day by spot price, and its number of different quote times.

    Of prices with the same time, the greatest counts.  Repeated bars change nothing; bars without time or price are left out.
    """
    earliest = F.struct(F.col("Timestamp"), (-F.col("Close")).alias("less"))
    return (
        bars.where("Timestamp is not null and Close is not null")
        .groupBy("symbol", F.to_date("Timestamp").alias("trade_date"))
        .agg(
            F.min_by("Close", earliest).alias("open"),
            F.max("Close").alias("high"),
            F.min("Close").alias("low"),
            F.max_by("Close", F.struct("Timestamp", "Close")).alias("close"),
            F.size(F.collect_set("Timestamp")).cast("long").alias("quotes"),
        )
    )


def start_spot_candles(
    spark: SparkSession, payload_dir: str, candles: MonthlyTable, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Read what has landed in ``payload_dir`` since the last run into the candle table, then stop."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # dealt to all cores, since a large landing may be a single file, which one task would decode alone
    payloads = reader.parquet(payload_dir).repartition(spark.sparkContext.defaultParallelism, "received_at", "payload")
    changed = spot_candles(quote_bars(decode_quotes(payloads)))

    def put(batch: DataFrame, _: int) -> None:
        # whole aggregates, so a batch that is repeated after a failure writes the same rows again
        rows = stage(batch.withColumn(candles.period, month_of(F.col("trade_date"))), "candles")
        candles.upsert(rows, ("symbol", "trade_date"))

    writer = changed.writeStream.outputMode("update").foreachBatch(put)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


# Reference SQL (DuckDB, tables as views under their names) -----------------

SPOT_CANDLES_SQL = (
    'SELECT symbol, CAST("Timestamp" AS DATE) AS trade_date, arg_min("Close", ("Timestamp", -"Close")) AS open, max("Close") AS high, '
    'min("Close") AS low, arg_max("Close", ("Timestamp", "Close")) AS close, count(DISTINCT "Timestamp") AS quotes '
    f'FROM ({QUOTE_BARS_SQL}) WHERE "Timestamp" IS NOT NULL AND "Close" IS NOT NULL GROUP BY 1, 2'
)
