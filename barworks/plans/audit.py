"""Audit jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.arithmetic import range_percent
from barworks.operators.asof import latest_before
from barworks.operators.audit import calendar_gaps, landing_lag, rollup_drift
from barworks.operators.rollup import daily_rollup
from barworks.plans.archive import DROP_INCOMPLETE_ROWS_SQL, archive_lines, clean_archive
from barworks.plans.inputs import read_input
from barworks.plans.quotes import QUOTE_BARS_SQL, QUOTE_DECODE_SQL, landed_quote_bars, landed_quotes
from barworks.plans.silver import DAILY_ROLLUP_SQL
from barworks.staging import stage


def silver_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days missing from silver inside each symbol's summarised span."""
    return calendar_gaps(read_input(spark, data_dir, "daily_summary"))


def silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver against a rollup of the current bronze, for the symbol-days both hold."""
    silver = read_input(spark, data_dir, "daily_summary")
    return rollup_drift(silver, daily_rollup(read_input(spark, data_dir, "bronze_bars")))


def quote_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each symbol's quotes land, and how many miss the next daily run."""
    return landing_lag(landed_quotes(spark, data_dir))


def live_vs_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live quote beside the archive's latest price at that moment, with the difference in percent."""
    bars = clean_archive(archive_lines(spark, data_dir), None).select("symbol", "Timestamp", "seq", "Close")
    quotes = landed_quote_bars(spark, data_dir).select("symbol", "Timestamp", F.col("Close").alias("live_price"))
    found = latest_before(quotes, stage(bars, "archive-prices"), "bar")
    found = found.select("symbol", "Timestamp", "live_price", F.col("bar.Timestamp").alias("archive_ts"), F.col("bar.Close").alias("archive_price"))
    difference = range_percent(F.col("live_price"), F.col("archive_price"), F.col("archive_price"))
    return found.withColumn("diff_pct", difference)


# Reference SQL (DuckDB, tables as views under their names) -----------------

LIVE_VS_ARCHIVE_SQL = (
    f'WITH b AS (SELECT symbol, "Timestamp", arg_max("Close", seq) AS price FROM ({DROP_INCOMPLETE_ROWS_SQL}) GROUP BY 1, 2) '
    'SELECT q.symbol, q."Timestamp", q."Close" AS live_price, b."Timestamp" AS archive_ts, b.price AS archive_price, '
    'CAST(q."Close" - b.price AS DOUBLE) / nullif(CAST(b.price AS DOUBLE), 0) * 100 AS diff_pct '
    f'FROM ({QUOTE_BARS_SQL}) q ASOF LEFT JOIN b ON q.symbol = b.symbol AND q."Timestamp" >= b."Timestamp"'
)

SILVER_GAPS_SQL = (
    "SELECT symbol, CAST(unnest(generate_series(prev + 1, trade_date - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM ("
    "SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM daily_summary"
    ") WHERE trade_date - prev > 1"
)
SILVER_DRIFT_SQL = (
    f"WITH r AS ({DAILY_ROLLUP_SQL}) SELECT s.symbol, s.trade_date, "
    "s.daily_high AS silver_daily_high, r.daily_high AS bronze_daily_high, "
    "s.daily_low AS silver_daily_low, r.daily_low AS bronze_daily_low, "
    "s.avg_price AS silver_avg_price, r.avg_price AS bronze_avg_price, "
    "s.total_volume AS silver_total_volume, r.total_volume AS bronze_total_volume, "
    "(s.daily_high IS NOT DISTINCT FROM r.daily_high AND s.daily_low IS NOT DISTINCT FROM r.daily_low "
    "AND s.avg_price IS NOT DISTINCT FROM r.avg_price AND s.total_volume IS NOT DISTINCT FROM r.total_volume) AS matches "
    "FROM daily_summary s JOIN r ON s.symbol = r.symbol AND s.trade_date = r.trade_date"
)
QUOTE_LANDING_LAG_SQL = (
    f"WITH q AS ({QUOTE_DECODE_SQL}), "
    "b AS (SELECT batch_id, max(max(received_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS landed_at "
    "FROM q GROUP BY batch_id) "
    "SELECT symbol, CAST(count(*) AS BIGINT) AS quotes, "
    "CAST(count(*) FILTER (WHERE landed_at > CAST(CAST(received_at AS DATE) + 1 AS TIMESTAMP)) AS BIGINT) AS missed_next_run, "
    "max(epoch(landed_at - received_at) / 3600.0) AS max_lag_hours "
    "FROM q JOIN b USING (batch_id) GROUP BY symbol"
)
