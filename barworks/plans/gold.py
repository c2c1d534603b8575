"""The gold job and the dashboard reports over gold.

Gold is rebuilt whole from silver on every run; the reports read gold (or
compute it from a silver table) and return small per-symbol DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators import reports
from barworks.operators.metrics import daily_volatility, gold_metrics, rolling_mean
from barworks.operators.rollup import daily_rollup
from barworks.plans.inputs import read_input
from barworks.plans.quotes import QUOTE_BARS_SQL
from barworks.plans.silver import TOUCHED_DAYS_REFRESH_SQL
from barworks.schemas import GOLD_COLUMNS
from barworks.sources.layers import Layers, month_of
from barworks.staging import stage

GOLD_MEASURES = GOLD_COLUMNS[2:]


def rebuild_gold(layers: Layers, rows: int = 7) -> None:
    """Replace gold with the metrics of the current silver."""
    layers.overwrite("gold", gold_metrics(layers.read("silver"), rows=rows))


def refresh_gold(layers: Layers, days: DataFrame, rows: int = 7) -> DataFrame:
    """Bring gold up to date after the silver rows of ``days`` (``symbol``, ``trade_date``) were inserted or changed.

    A day's average reaches into the ``rows - 1`` gold rows after it, so these are computed and
    written as well; all others keep their values.  Returns the rows written, with their old values
    (``old_...``; NULL where ``inserted``).  Gold must have been right before the change.
    """
    days = stage(days.select("symbol", "trade_date").distinct(), "changed-days")
    silver = layers.read("silver").join(days.select("symbol").distinct(), "symbol", "left_semi")
    marked = silver.join(days.withColumn("changed", F.lit(1)), ["symbol", "trade_date"], "left")
    reach = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(rows - 1), Window.currentRow)
    reached = marked.select("symbol", "trade_date", F.max("changed").over(reach).alias("reached"))
    new = gold_metrics(silver, rows=rows).join(reached.where("reached = 1").drop("reached"), ["symbol", "trade_date"], "left_semi")
    new = stage(new, "gold-changes")
    old = layers.read("gold").select("symbol", "trade_date", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in GOLD_MEASURES])
    months = [r[0] for r in new.select(month_of(F.col("trade_date"))).distinct().collect()]
    layers.upsert("gold", new, months)
    return new.join(old, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", F.col("known").isNull().alias("inserted"), *GOLD_MEASURES, *[f"old_{c}" for c in GOLD_MEASURES]
    )


# Jobs over the tables of a data folder ------------------------------------


def silver_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_summary")


def gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed from the silver table of the data folder."""
    return gold_metrics(silver_input(spark, data_dir))


def rolling_average(spark: SparkSession, data_dir: str, rows: int = 7) -> DataFrame:
    silver = silver_input(spark, data_dir)
    return silver.select("symbol", "trade_date", rolling_mean(F.col("avg_price"), rows=rows).alias("rolling_7d_avg"))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_input(spark, data_dir)
    return silver.select("symbol", "trade_date", daily_volatility(silver).alias("daily_volatility_pct"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gold_history(gold_from_silver(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.latest_days(gold_from_silver(spark, data_dir), k)


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point that the dashboard's charts plot."""
    return reports.chart_points(gold_from_silver(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_series(gold_from_silver(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_series(gold_from_silver(spark, data_dir))


def volatility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volatility_series(gold_from_silver(spark, data_dir))


def oldest_snapshot(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.oldest_snapshot(gold_from_silver(spark, data_dir), k)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_row(gold_from_silver(spark, data_dir))


def latest_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_vs_previous(gold_from_silver(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(gold_from_silver(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_labels(reports.kpi_summary(gold_from_silver(spark, data_dir)))


def snapshot_labels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.snapshot_labels(reports.oldest_snapshot(gold_from_silver(spark, data_dir), k))


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver columns a price chart needs, and no others."""
    return silver_input(spark, data_dir).select("symbol", "trade_date", "avg_price")


def gold_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold straight from bronze bars: daily rollup, then the metrics."""
    return gold_metrics(daily_rollup(read_input(spark, data_dir, "bronze_bars")))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_GOLD = (
    "SELECT symbol, trade_date, avg_price, "
    "avg(avg_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg, "
    "CAST(daily_high - daily_low AS DOUBLE) / nullif(avg_price, 0) * 100 AS daily_volatility_pct "
    "FROM {source}"
)


def gold_sql(silver: str) -> str:
    """Gold over the rows of a query."""
    return _GOLD.format(source=f"({silver})")


GOLD_REBUILD_SQL = _GOLD.format(source="daily_summary")
ROLLING_7_AVG_SQL = f"SELECT symbol, trade_date, rolling_7d_avg FROM ({GOLD_REBUILD_SQL})"
DAILY_VOLATILITY_SQL = f"SELECT symbol, trade_date, daily_volatility_pct FROM ({GOLD_REBUILD_SQL})"
GOLD_HISTORY_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS pos "
    f"FROM ({GOLD_REBUILD_SQL})"
)
LATEST_DAYS_AUDIT_SQL = f"SELECT symbol, trade_date, avg_price, pos FROM ({GOLD_HISTORY_SQL}) WHERE pos <= 5"
PRICE_SERIES_SQL = (
    "SELECT symbol, trade_date, avg_price, "
    "CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS pos "
    f"FROM ({GOLD_REBUILD_SQL})"
)
TREND_SERIES_SQL = (
    "SELECT symbol, trade_date, rolling_7d_avg, "
    "CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS pos "
    f"FROM ({GOLD_REBUILD_SQL}) WHERE rolling_7d_avg IS NOT NULL"
)
VOLATILITY_SERIES_SQL = f"SELECT symbol, trade_date, daily_volatility_pct FROM ({GOLD_REBUILD_SQL})"
OLDEST_SNAPSHOT_SQL = (
    "SELECT symbol, trade_date, avg_price, rolling_7d_avg, "
    "CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS pos FROM ("
    "SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS age "
    f"FROM ({GOLD_REBUILD_SQL})) WHERE age <= 10"
)
LATEST_ROW_SQL = f"SELECT symbol, trade_date, avg_price, rolling_7d_avg, daily_volatility_pct FROM ({GOLD_HISTORY_SQL}) WHERE pos = 1"
_HEADLINE = (
    "SELECT symbol, trade_date, avg_price, rolling_7d_avg, daily_volatility_pct, "
    "CASE WHEN prev_date IS NULL THEN 0.0 ELSE avg_price - prev_price END AS price_change, "
    "CASE WHEN prev_date IS NULL THEN 0.0 ELSE daily_volatility_pct - prev_vol END AS volatility_change, "
    "days FROM ("
    "SELECT *, row_number() OVER w AS pos, lead(trade_date) OVER w AS prev_date, "
    "lead(avg_price) OVER w AS prev_price, lead(daily_volatility_pct) OVER w AS prev_vol, "
    "count(*) OVER (PARTITION BY symbol) AS days "
    f"FROM ({GOLD_REBUILD_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date DESC)) WHERE pos = 1"
)
LATEST_VS_PREVIOUS_SQL = f"SELECT symbol, trade_date, price_change, volatility_change FROM ({_HEADLINE})"
KPI_SUMMARY_SQL = (
    "SELECT symbol, trade_date, avg_price AS price, price_change, rolling_7d_avg AS moving_avg, "
    "daily_volatility_pct AS volatility, volatility_change, CAST(days AS BIGINT) AS days "
    f"FROM ({_HEADLINE})"
)
KPI_LABELS_SQL = (
    "SELECT symbol, '$' || format('{:,.2f}', price) AS price_label, format('{:,.2f}', price_change) AS change_label, "
    "CASE WHEN moving_avg IS NULL THEN 'Calculating...' ELSE '$' || format('{:,.2f}', moving_avg) END AS avg_label, "
    "format('{:.2f}', volatility) || '%' AS vol_label, format('{:.2f}', volatility_change) || '%' AS vol_change_label, "
    "CAST(days AS VARCHAR) || ' Days' AS days_label "
    f"FROM ({KPI_SUMMARY_SQL})"
)
SNAPSHOT_LABELS_SQL = (
    "SELECT symbol, pos, trade_date, format('{:.2f}', avg_price) AS avg_text, "
    f"format('{{:.2f}}', rolling_7d_avg) AS avg7_text FROM ({OLDEST_SNAPSHOT_SQL})"
)
LAYER_SCAN_SQL = "SELECT symbol, trade_date, avg_price FROM daily_summary"
BARS_TO_GOLD_SQL = _GOLD.format(
    source=(
        "(SELECT symbol, CAST(\"Timestamp\" AS DATE) AS trade_date, max(\"High\") AS daily_high, min(\"Low\") AS daily_low, "
        "CAST(sum(\"Close\") AS DOUBLE) / count(\"Close\") AS avg_price FROM bronze_bars "
        "WHERE \"Timestamp\" IS NOT NULL GROUP BY 1, 2)"
    )
)


def _gold_changes_sql() -> str:
    measures = "avg_price, rolling_7d_avg, daily_volatility_pct"
    return (
        f"WITH new AS ({gold_sql(TOUCHED_DAYS_REFRESH_SQL)}), old AS ({GOLD_REBUILD_SQL}), "
        f'touched AS (SELECT DISTINCT symbol, CAST("Timestamp" AS DATE) AS trade_date, 1 AS hit FROM ({QUOTE_BARS_SQL})), '
        "marked AS (SELECT new.*, max(hit) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING) AS reached "
        "FROM new LEFT JOIN touched USING (symbol, trade_date)) "
        f"SELECT symbol, trade_date, old.symbol IS NULL AS inserted, {', '.join('m.' + c for c in measures.split(', '))}, "
        + ", ".join(f"old.{c} AS old_{c}" for c in measures.split(", "))
        + " FROM marked m LEFT JOIN old USING (symbol, trade_date) WHERE reached = 1"
    )


GOLD_CHANGES_SQL = _gold_changes_sql()
