"""How good the inputs are before anything is loaded: each archive file's lines, and the live feed's outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.plans.archive import ARCHIVE_SCAN_SQL, DROP_INCOMPLETE_ROWS_SQL
from barworks.plans.inputs import read_input
from barworks.plans.quotes import QUOTE_DECODE_SQL
from barworks.schemas import VALUE_COLUMNS
from barworks.sources.archive import parse_bars
from barworks.sources.quotes import decode_quotes
from barworks.staging import stage

FIGURES = VALUE_COLUMNS[1:]


def audit_archive_files(lines: DataFrame) -> DataFrame:
    """One row per archive file: its lines, how many are repeated, late, empty, partial or lost in cleaning, its times and longest gap.

    A line is repeated if it equals the one before it, late if a line before it has a later time, and
    dropped if it comes before its symbol has had a value in every column.  ``longest_gap`` is in seconds.
    """
    bars = stage(parse_bars(lines, keep=("seq", "src_file", "symbol")), "archive-lines")
    # after the forward fill a symbol's lines are complete from the latest first value on
    firsts = bars.groupBy("symbol").agg(*[F.min(F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in VALUE_COLUMNS])
    start = F.when(F.greatest(*[F.col(c).isNull() for c in VALUE_COLUMNS]), F.lit(None)).otherwise(F.greatest(*VALUE_COLUMNS))
    starts = stage(firsts.select("symbol", start.alias("start")), "starts")
    in_order = Window.partitionBy("src_file").orderBy("seq")
    line = F.struct(*VALUE_COLUMNS)
    missing = sum(F.col(c).isNull().cast("int") for c in FIGURES)
    marked = bars.join(starts, "symbol").select(
        "src_file",
        "Timestamp",
        F.coalesce(F.lag(line).over(in_order) == line, F.lit(False)).alias("repeated"),
        (F.col("Timestamp") < F.max("Timestamp").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).alias("late"),
        missing.alias("missing"),
        (F.col("start").isNull() | (F.col("seq") < F.col("start"))).alias("dropped"),
    )
    report = marked.groupBy("src_file").agg(
        F.count("*").alias("lines"),
        *[F.count_if(c).alias(c) for c in ("repeated", "late")],
        F.count_if(F.col("missing") == len(FIGURES)).alias("no_trade"),
        F.count_if(F.col("missing").between(1, len(FIGURES) - 1)).alias("partial"),
        F.count_if("dropped").alias("dropped"),
        F.min("Timestamp").alias("first_time"),
        F.max("Timestamp").alias("last_time"),
    )
    times = bars.where("Timestamp is not null").select("src_file", "Timestamp").distinct()
    ahead = F.lead("Timestamp").over(Window.partitionBy("src_file").orderBy("Timestamp"))
    gap = F.timestamp_diff("MICROSECOND", F.col("Timestamp"), ahead) / 1e6
    gaps = times.select("src_file", gap.alias("gap")).groupBy("src_file").agg(F.max("gap").alias("longest_gap"))
    return report.join(gaps, "src_file", "left")


def feed_uptime(payloads: DataFrame, aim: float = 99.9) -> DataFrame:
    """Per poller: its checks, failed checks and outages, and whether its uptime meets the ``aim`` (percent).

    A check is one time at which the poller received something; it is good if that holds a quote.  An outage
    lasts from the first failed check to the next good one, or to the last check.  Rows delivered again or late change nothing.
    """
    checks = payloads.select("poller", "received_at").distinct()
    good = decode_quotes(payloads, keep=("poller",)).select("poller", "received_at").distinct().withColumn("good", F.lit(True))
    in_order = Window.partitionBy("poller").orderBy("received_at")
    seen = checks.join(good, ["poller", "received_at"], "left").select("poller", "received_at", F.coalesce("good", F.lit(False)).alias("good"))
    failed = ~F.col("good")
    seen = seen.select(
        "*",
        # a failed check lasts until the next check; an outage is a run of them
        F.when(failed, F.timestamp_diff("MICROSECOND", F.col("received_at"), F.coalesce(F.lead("received_at").over(in_order), "received_at"))).alias("down"),
        F.sum(F.col("good").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
    )
    runs = seen.groupBy("poller", "run").agg(
        F.count("*").alias("checks"), F.count_if(failed).alias("failed"), F.sum("down").alias("down"),
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
    )
    whole = runs.groupBy("poller").agg(
        F.sum("checks").alias("checks"), F.sum("failed").alias("failed"), F.count_if(F.col("failed") > 0).alias("outages"),
        (F.coalesce(F.sum("down"), F.lit(0)) / 1e6).alias("down_seconds"), (F.coalesce(F.max("down"), F.lit(0)) / 1e6).alias("longest_seconds"),
        (F.timestamp_diff("MICROSECOND", F.min("first"), F.max("last")) / 1e6).alias("span"),
    )
    uptime = 100 * (1 - F.try_divide("down_seconds", "span"))
    return whole.withColumn("uptime_pct", uptime).withColumn("met", F.col("uptime_pct") >= aim).drop("span")


# Jobs over the tables of a data folder ------------------------------------


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_archive_files(read_input(spark, data_dir, "archive_bars"))


def live_feed_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_uptime(read_input(spark, data_dir, "quote_payloads"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_LINE = ", ".join(f'"{c}"' for c in VALUE_COLUMNS)
_MISSING = " + ".join(f'("{c}" IS NULL)::INT' for c in FIGURES)
ARCHIVE_FILE_AUDIT_SQL = (
    f"WITH lines AS (SELECT a.src_file, s.* FROM ({ARCHIVE_SCAN_SQL}) s JOIN archive_bars a USING (seq)), "
    f"kept AS (SELECT seq FROM ({DROP_INCOMPLETE_ROWS_SQL})), "
    f"marked AS (SELECT *, lag(({_LINE})) OVER w IS NOT DISTINCT FROM ({_LINE}) AND row_number() OVER w > 1 AS repeated, "
    '"Timestamp" < max("Timestamp") OVER (PARTITION BY src_file ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late, '
    f"{_MISSING} AS missing, seq NOT IN (FROM kept) AS dropped FROM lines WINDOW w AS (PARTITION BY src_file ORDER BY seq)), "
    'gaps AS (SELECT src_file, date_diff(\'microsecond\', "Timestamp", lead("Timestamp") OVER (PARTITION BY src_file ORDER BY "Timestamp")) / 1e6 AS gap '
    'FROM (SELECT DISTINCT src_file, "Timestamp" FROM lines WHERE "Timestamp" IS NOT NULL)) '
    "SELECT src_file, count(*) AS lines, count(*) FILTER (repeated) AS repeated, count(*) FILTER (late) AS late, count(*) FILTER (missing = 6) AS no_trade, "
    "count(*) FILTER (missing BETWEEN 1 AND 5) AS partial, count(*) FILTER (dropped) AS dropped, "
    'min("Timestamp") AS first_time, max("Timestamp") AS last_time, (SELECT max(gap) FROM gaps g WHERE g.src_file = m.src_file) AS longest_gap '
    "FROM marked m GROUP BY src_file"
)
FEED_UPTIME_SQL = (
    f"WITH good AS (SELECT DISTINCT p.poller, p.received_at FROM quote_payloads p WHERE EXISTS (SELECT 1 FROM ({QUOTE_DECODE_SQL.replace('SELECT received_at, batch_id, member', 'SELECT received_at, batch_id, payload, member', 1)}) q "
    "WHERE q.received_at = p.received_at AND q.payload = p.payload)), "
    "checks AS (SELECT DISTINCT poller, received_at AS t, (poller, received_at) IN (SELECT (poller, received_at) FROM good) AS good FROM quote_payloads), "
    "starts AS (SELECT *, NOT good AND lag(good, 1, true) OVER w AS begins, max(t) OVER (PARTITION BY poller) AS last_t FROM checks WINDOW w AS (PARTITION BY poller ORDER BY t)), "
    "outages AS (SELECT poller, date_diff('microsecond', t, coalesce((SELECT min(c.t) FROM checks c WHERE c.poller = s.poller AND c.good AND c.t > s.t), last_t)) / 1e6 AS seconds "
    "FROM starts s WHERE begins), "
    "sums AS (SELECT poller, count(*) AS outages, sum(seconds) AS down, max(seconds) AS longest FROM outages GROUP BY poller), "
    "whole AS (SELECT poller, count(*) AS checks, count(*) FILTER (NOT good) AS failed, date_diff('microsecond', min(t), max(t)) / 1e6 AS span FROM checks GROUP BY poller) "
    "SELECT poller, checks, failed, coalesce(outages, 0) AS outages, coalesce(down, 0.0) AS down_seconds, coalesce(longest, 0.0) AS longest_seconds, "
    "100 * (1 - coalesce(down, 0) / nullif(span, 0)) AS uptime_pct, 100 * (1 - coalesce(down, 0) / nullif(span, 0)) >= 99.9 AS met FROM whole LEFT JOIN sums USING (poller)"
)
