"""The silver job: daily summaries of the bronze days after each symbol's high-water mark.

Existing days are never recomputed by :func:`refresh_silver`, so a late bar
for a summarised day is ignored, as the daily run has always done.
:func:`refresh_touched_days` is the late-data variant: it recomputes every
symbol-day that new bars touch, earlier days included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.merge import upsert_by_key
from barworks.operators.rollup import daily_rollup, high_water_mark, new_days_filter
from barworks.plans.inputs import read_input
from barworks.plans.quotes import QUOTE_BARS_SQL, landed_quote_bars
from barworks.schemas import BAR_COLUMNS, SILVER_KEY
from barworks.sources.layers import PERIOD, Layers, in_months, month_of
from barworks.staging import stage


def unsummarised_bars(layers: Layers, marks: DataFrame) -> DataFrame:
    """Bronze bars dated after their symbol's mark, scanning only months that hold such a bar.

    The months are found from each symbol's last bar in each month, so a symbol
    that was never summarised and has no new bars does not widen the scan.
    """
    bronze = layers.bronze_with_period()
    last = bronze.groupBy("symbol", PERIOD).agg(F.max("Timestamp").alias("Timestamp"))
    months = [r[PERIOD] for r in new_days_filter(last, marks).select(PERIOD).distinct().collect()]
    return new_days_filter(bronze.where(in_months(months)).select(*BAR_COLUMNS), marks)


def refresh_silver(layers: Layers) -> None:
    """Summarise bronze days after each symbol's mark and upsert them into silver.

    Only bronze months with unsummarised bars are scanned for them.
    """
    silver = layers.read("silver")
    marks = stage(high_water_mark(silver, layers.read("bronze").select("symbol")), "marks")
    layers.upsert_silver(daily_rollup(unsummarised_bars(layers, marks)))


def refresh_touched_days(
    layers: Layers,
    new_bars: DataFrame,
    load_id: str | None = None,
    recompute_from: dt.date | None = None,
) -> None:
    """Append new bars to bronze, then recompute every symbol-day they touch and upsert it.

    Only the touched months of bronze are read (partition pruning), and only
    the touched symbol-days within them (a semi join on symbol and day).
    With a ``load_id``, bars already in bronze under that id are replaced, so a
    replayed batch does not count twice and a partly written one is completed; the
    recompute itself is idempotent because it reads whole days from bronze.  Days
    before ``recompute_from`` keep their silver rows: their older bars are gone, so a
    recompute would shrink them.  By default that is the first day that the last
    retention run left whole.
    """
    new_bars = stage(new_bars.select(*BAR_COLUMNS), "new-bars")
    touched = new_bars.where(F.col("Timestamp").isNotNull()).select(
        "symbol", F.to_date("Timestamp").alias("_day")
    ).distinct()
    held = {r["m"] for r in new_bars.select(month_of(F.col("Timestamp")).alias("m")).distinct().collect()}
    recompute_from = recompute_from or layers.first_whole_day()
    if recompute_from is not None:
        touched = touched.where(F.col("_day") >= F.lit(recompute_from))
    months = sorted(r["m"] for r in touched.select(month_of(F.col("_day")).alias("m")).distinct().collect())
    if load_id is None:
        layers.append_bronze(new_bars)
    else:
        layers.put_load(new_bars, load_id, held)
    recompute_days(layers, touched, months)


def recompute_days(layers: Layers, days: DataFrame, months: list[dt.date]) -> None:
    """Summarise the given (``symbol``, ``_day``) rows, which lie in ``months``, anew from bronze and upsert them."""
    if not months:
        return
    bronze = layers.bronze_with_period().where(F.col(PERIOD).isin(months)).select(*BAR_COLUMNS)
    day_of_bar = bronze.withColumn("_day", F.to_date("Timestamp"))
    relevant = day_of_bar.join(days, ["symbol", "_day"], "left_semi").drop("_day")
    layers.upsert_silver(daily_rollup(relevant), months)


# Jobs over the tables of a data folder ------------------------------------


def bronze_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_bars")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_summary")


def bronze_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per symbol and day of all bronze bars."""
    return daily_rollup(bronze_bars(spark, data_dir))


def silver_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-water mark of every symbol in silver or bronze."""
    return high_water_mark(daily_summary(spark, data_dir), bronze_bars(spark, data_dir).select("symbol"))


def bars_after_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze bars a silver refresh reads: those dated after their symbol's mark."""
    bronze = bronze_bars(spark, data_dir)
    marks = stage(high_water_mark(daily_summary(spark, data_dir), bronze.select("symbol")), "marks")
    return new_days_filter(bronze, marks)


def rollup_after_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries of only the days after each symbol's mark."""
    return daily_rollup(bars_after_marks(spark, data_dir))


def silver_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as the refresh leaves it, computed without writing."""
    return upsert_by_key(daily_summary(spark, data_dir), rollup_after_marks(spark, data_dir), SILVER_KEY)


def silver_after_full_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver merged with the rollup of all of bronze, computed without writing."""
    return upsert_by_key(daily_summary(spark, data_dir), bronze_daily_rollup(spark, data_dir), SILVER_KEY)


def silver_after_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with every symbol-day touched by landed quotes recomputed, computed without writing."""
    new_bars = landed_quote_bars(spark, data_dir)
    touched = new_bars.where(F.col("Timestamp").isNotNull()).select(
        "symbol", F.to_date("Timestamp").alias("_day")
    ).distinct()
    bars = bronze_bars(spark, data_dir).unionByName(new_bars)
    relevant = bars.join(touched, (bars["symbol"] == touched["symbol"]) & (F.to_date(bars["Timestamp"]) == touched["_day"]), "left_semi")
    return upsert_by_key(daily_summary(spark, data_dir), daily_rollup(relevant), SILVER_KEY)


# Reference SQL (DuckDB, tables as views under their names) -----------------


def rollup_sql(source: str) -> str:
    return (
        'SELECT symbol, CAST("Timestamp" AS DATE) AS trade_date, max("High") AS daily_high, '
        'min("Low") AS daily_low, CAST(sum("Close") AS DOUBLE) / count("Close") AS avg_price, '
        'CAST(sum("Volume") AS DECIMAL(38,8)) AS total_volume '
        f'FROM ({source}) WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2'
    )


def upsert_sql(incoming: str) -> str:
    return (
        f"WITH incoming AS ({incoming}) "
        "SELECT * FROM daily_summary s WHERE NOT EXISTS ("
        "SELECT 1 FROM incoming i WHERE i.symbol = s.symbol AND i.trade_date = s.trade_date) "
        "UNION ALL SELECT * FROM incoming"
    )


DAILY_ROLLUP_SQL = rollup_sql("SELECT * FROM bronze_bars")
HIGH_WATER_MARK_SQL = (
    "SELECT symbol, coalesce(max(trade_date), DATE '1900-01-01') AS mark FROM ("
    "SELECT symbol, trade_date FROM daily_summary UNION ALL SELECT symbol, NULL FROM bronze_bars"
    ") GROUP BY symbol"
)
NEW_DAYS_FILTER_SQL = (
    "SELECT b.* FROM bronze_bars b LEFT JOIN ("
    "SELECT symbol, max(trade_date) AS mark FROM daily_summary GROUP BY symbol) m ON b.symbol = m.symbol "
    "WHERE b.\"Timestamp\" IS NOT NULL AND CAST(b.\"Timestamp\" AS DATE) > coalesce(m.mark, DATE '1900-01-01')"
)
NEW_DAYS_ROLLUP_SQL = rollup_sql(NEW_DAYS_FILTER_SQL)
SILVER_REFRESH_SQL = upsert_sql(NEW_DAYS_ROLLUP_SQL)
UPSERT_BY_KEY_SQL = upsert_sql(DAILY_ROLLUP_SQL)


def merge_into_silver(layers: Layers, rollup: DataFrame) -> None:
    """Upsert daily summaries into silver: new symbol-days are inserted, existing ones replaced."""
    layers.upsert_silver(rollup)


def _touched_days_sql() -> str:
    incoming = (
        f"WITH nb AS ({QUOTE_BARS_SQL}), "
        "touched AS (SELECT DISTINCT symbol, CAST(\"Timestamp\" AS DATE) AS d FROM nb WHERE \"Timestamp\" IS NOT NULL), "
        "allb AS (SELECT * FROM bronze_bars UNION ALL SELECT * FROM nb), "
        "rel AS (SELECT a.* FROM allb a JOIN touched t ON a.symbol = t.symbol AND CAST(a.\"Timestamp\" AS DATE) = t.d) "
        + rollup_sql("SELECT * FROM rel")
    )
    return upsert_sql(incoming)


TOUCHED_DAYS_REFRESH_SQL = _touched_days_sql()
