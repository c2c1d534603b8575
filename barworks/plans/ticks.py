"""Archive bars with implausible prices: set aside, and what they do to each day's figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.config import new_scratch_dir
from barworks.functions.arithmetic import range_percent
from barworks.operators.ticks import mark_bad_ticks
from barworks.plans.archive import DROP_INCOMPLETE_ROWS_SQL, archive_lines, clean_archive
from barworks.staging import stage


def tick_damage(marked: DataFrame) -> DataFrame:
    """Per symbol and day with a bad bar: mean price and volatility with the bad bars and (``clean_``) without them.

    The clean figures are NULL on a day whose bars are all bad, a volatility also where the mean price is zero.
    """
    good = ~F.col("bad")

    def figures(prefix: str, counts: Column) -> list[Column]:
        close, high, low = (F.when(counts, F.col(c)) for c in ("Close", "High", "Low"))
        mean = F.try_divide(F.sum(close).cast("double"), F.count(close))
        return [mean.alias(f"{prefix}avg_price"), range_percent(F.max(high), F.min(low), mean).alias(f"{prefix}volatility")]

    days = marked.groupBy("symbol", F.to_date("Timestamp").alias("trade_date")).agg(
        F.count("*").alias("bars"), F.count_if("bad").alias("bad_bars"), *figures("", F.lit(True)), *figures("clean_", good)
    )
    return days.where("bad_bars > 0")


def set_bad_ticks_aside(lines: DataFrame, path: str) -> DataFrame:
    """Write the archive's bad bars to a new table at ``path`` and return the days they distort (see :func:`tick_damage`).

    All complete bars of the archive are judged, whatever a load would keep of them.
    """
    bars = stage(clean_archive(lines, None), "complete-bars")
    marked = stage(mark_bad_ticks(bars), "marked-bars")
    marked.where("bad").drop("bad").write.parquet(path)
    return tick_damage(marked)


def bad_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over a folder's archive; the bad bars go to a new table in the session's checkpoint folder."""
    return set_bad_ticks_aside(archive_lines(spark, data_dir), new_scratch_dir(spark, "bad-bars"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_MEANS = (
    '(sum("Close") {f})::DOUBLE / nullif((count(*) {f}), 0) AS {p}avg_price, '
    '((max("High") {f}) - (min("Low") {f}))::DOUBLE / nullif((sum("Close") {f})::DOUBLE / nullif((count(*) {f}), 0), 0) * 100 AS {p}volatility'
)
BAD_TICK_REPORT_SQL = (
    'WITH near AS (SELECT *, list_sort(list("Close") OVER (PARTITION BY symbol ORDER BY "Timestamp", seq ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS l '
    f"FROM ({DROP_INCOMPLETE_ROWS_SQL})), "
    "middle AS (SELECT *, l[(len(l) + 1) // 2] + l[len(l) // 2 + 1] AS twice FROM near), "
    'marked AS (SELECT *, 2 * abs(2 * "Close" - twice) > abs(twice) AS bad FROM middle) '
    'SELECT symbol, "Timestamp"::DATE AS trade_date, count(*) AS bars, count(*) FILTER (bad) AS bad_bars, '
    + _MEANS.format(f="FILTER (true)", p="")
    + ", "
    + _MEANS.format(f="FILTER (NOT bad)", p="clean_")
    + " FROM marked GROUP BY ALL HAVING bad_bars > 0"
)
