"""Quality and bookkeeping reports over the layers and the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.quality import bronze_quality_counts, null_price_gate
from barworks.operators.retention import kept_by_retention, retention_prune
from barworks.operators.clean import complete_row_counts
from barworks.plans.archive import DROP_INCOMPLETE_ROWS_SQL
from barworks.sources.archive import parse_bars
from barworks.plans.gold import GOLD_REBUILD_SQL, gold_from_silver
from barworks.plans.inputs import read_input
from barworks.sources.layers import PERIOD, Layers


def prune_bronze(layers: Layers, as_of: dt.datetime, days: int = 30) -> None:
    """Delete bronze rows strictly older than ``as_of - days``; NULL times stay.

    Months before the cutoff's leave the table unread, and the cutoff's own month is rewritten if it
    holds expired rows, all in one step; then their files are overwritten.  The cutoff is
    noted beside the layers, so that late bars do not recompute days that are no longer whole.
    """
    cutoff = as_of - dt.timedelta(days=days)
    month = cutoff.date().replace(day=1)
    expired = {m for m in layers.tables["bronze"].months() if m and m < month}
    own = layers.bronze_rows().where(F.col(PERIOD) == F.lit(month))
    keep = kept_by_retention(F.col("Timestamp"), as_of, days)
    layers.note_retention(cutoff)
    if own.where(~keep).limit(1).count():
        layers.replace_bronze_months(own.where(keep).drop(PERIOD), {month, *expired})
    elif expired:
        layers.change("bronze", None, expired)
    layers.tables["bronze"].erase_replaced()


# Jobs over the tables of a data folder ------------------------------------


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NULL-close gate over the bronze table of the data folder."""
    return null_price_gate(read_input(spark, data_dir, "bronze_bars"))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol row, NULL and zero-close counts over bronze."""
    return bronze_quality_counts(read_input(spark, data_dir, "bronze_bars"))


def bronze_after_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Bronze without expired rows, computed without writing."""
    return retention_prune(read_input(spark, data_dir, "bronze_bars"), as_of, days)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: archive bars surviving cleaning (before any tail cut) and days in gold."""
    lines = read_input(spark, data_dir, "archive_bars")
    cleaned = complete_row_counts(parse_bars(lines)).select("symbol", F.col("complete_rows").alias("cleaned_rows"))
    gold = gold_from_silver(spark, data_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("gold_days"))
    symbols = (
        lines.select("symbol")
        .unionByName(read_input(spark, data_dir, "daily_summary").select("symbol"))
        .distinct()
    )
    return symbols.join(cleaned, "symbol", "left").join(gold, "symbol", "left").select(
        "symbol",
        F.coalesce("cleaned_rows", F.lit(0)).cast("long").alias("cleaned_rows"),
        F.coalesce("gold_days", F.lit(0)).cast("long").alias("gold_days"),
    )


# Reference SQL (DuckDB, tables as views under their names) -----------------

NULL_PRICE_GATE_SQL = (
    'SELECT CAST(count(*) FILTER (WHERE "Close" IS NULL) AS BIGINT) AS null_close, '
    'count(*) FILTER (WHERE "Close" IS NULL) = 0 AS passed FROM bronze_bars'
)
BRONZE_QUALITY_COUNTS_SQL = (
    "SELECT symbol, CAST(count(*) AS BIGINT) AS rows, "
    + ", ".join(
        f'CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS null_{c.lower()}'
        for c in ("Timestamp", "Open", "High", "Low", "Close", "Volume", "Weighted_Price")
    )
    + ', CAST(count(*) FILTER (WHERE "Close" = 0) AS BIGINT) AS zero_close FROM bronze_bars GROUP BY symbol'
)
RETENTION_PRUNE_SQL = (
    "SELECT * FROM bronze_bars WHERE \"Timestamp\" IS NULL "
    "OR \"Timestamp\" >= TIMESTAMP '2024-06-15 00:00:00' - INTERVAL 30 DAY"
)
ROW_COUNTS_SQL = (
    "WITH s AS (SELECT symbol FROM archive_bars UNION SELECT symbol FROM daily_summary), "
    f"c AS (SELECT symbol, count(*) AS n FROM ({DROP_INCOMPLETE_ROWS_SQL}) GROUP BY symbol), "
    f"g AS (SELECT symbol, count(*) AS n FROM ({GOLD_REBUILD_SQL}) GROUP BY symbol) "
    "SELECT s.symbol, CAST(coalesce(c.n, 0) AS BIGINT) AS cleaned_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS gold_days "
    "FROM s LEFT JOIN c ON s.symbol = c.symbol LEFT JOIN g ON s.symbol = g.symbol"
)
ENSURE_LAYERS_SQL = (
    "SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows FROM bronze_bars "
    "UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM daily_summary "
    "UNION ALL SELECT 'gold', CAST(0 AS BIGINT)"
)
