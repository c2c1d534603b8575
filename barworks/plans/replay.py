"""Replay of the daily run over a span, to show the silver history it freezes.

The daily run summarises, at each midnight, every day after a symbol's
high-water mark that has at least one bar, and never revisits a summarised
day.  A day's summary is therefore frozen by the first run that sees any of
its bars, from only the bars landed by then, and a day is skipped for good
when a later day of the same symbol was summarised first.

Instead of looping over midnights, the replay derives this in one pass:

* each live bar lands with its landing batch; a batch's landing time is the
  latest ingestion time of it and every earlier batch, and the first run to
  see a bar is the first midnight at or after that time; bars already in
  bronze (after the archive load) are seen by the first run;
* per symbol-day, ``seen`` is the first run that sees any of its bars;
* the mark just before a run is the greatest of the starting mark and every
  day first seen by an earlier run, so a day is summarised exactly when it is
  later than that;
* a summarised day rolls up the bars that were seen by its ``seen`` run.

Retention is not modelled: the replay keeps every bar it is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators.audit import landing_times
from barworks.operators.rollup import daily_rollup
from barworks.plans.archive import archive_over_bronze
from barworks.plans.inputs import read_input
from barworks.schemas import BAR_COLUMNS, NO_MARK, SILVER_COLUMNS
from barworks.staging import stage
from barworks.sources.quotes import decode_quotes, quote_bars


def first_midnight_at_or_after(ts: Column) -> Column:
    """The date of the first midnight at or after ``ts`` (the run that sees it)."""
    day = F.to_date(ts)
    return F.when(ts == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def landing_runs(live_bars: DataFrame) -> DataFrame:
    """Per landing batch: the date of the first run that sees it."""
    return landing_times(live_bars, "Timestamp").select("batch_id", first_midnight_at_or_after(F.col("landed_at")).alias("run_on"))


def replay_daily_runs(base_bars: DataFrame, live_bars: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver as daily runs would leave it, with ``frozen_on``, the run date that summarised each day.

    ``base_bars`` are in bronze before the first run; ``live_bars`` carry
    ``batch_id``; ``silver`` is the starting silver (its rows keep a NULL
    ``frozen_on``).
    """
    live = stage(live_bars.join(landing_runs(live_bars), "batch_id").select(*BAR_COLUMNS, "run_on"), "replay-live")
    first_run = live.agg(F.min("run_on")).first()[0]
    base = base_bars.select(*BAR_COLUMNS, F.lit(first_run).cast("date").alias("run_on"))
    # Staged once: the day table and the frozen rollup both read every bar.
    bars = stage(base.unionByName(live).where(F.col("Timestamp").isNotNull()).withColumn("_day", F.to_date("Timestamp")), "replay-bars")

    days = bars.groupBy("symbol", "_day").agg(F.min("run_on").alias("seen"))
    by_run = days.groupBy("symbol", "seen").agg(F.max("_day").alias("_latest_day"))
    earlier = Window.partitionBy("symbol").orderBy("seen").rowsBetween(Window.unboundedPreceding, -1)
    prior = by_run.select("symbol", "seen", F.max("_latest_day").over(earlier).alias("_prior"))
    start = silver.groupBy("symbol").agg(F.max("trade_date").alias("_start"))
    no_mark = F.lit(NO_MARK).cast("date")
    frozen_days = (
        days.join(prior, ["symbol", "seen"])
        .join(start, "symbol", "left")
        .where(F.col("_day") > F.greatest(F.coalesce("_start", no_mark), F.coalesce("_prior", no_mark)))
        .select("symbol", "_day", "seen")
    )
    frozen_bars = bars.join(frozen_days, ["symbol", "_day"]).where(F.col("run_on") <= F.col("seen"))
    rollup = daily_rollup(frozen_bars.drop("_day")).join(
        frozen_days.select("symbol", F.col("_day").alias("trade_date"), F.col("seen").alias("frozen_on")),
        ["symbol", "trade_date"],
    )
    kept = silver.select(*SILVER_COLUMNS, F.lit(None).cast("date").alias("frozen_on"))
    return kept.unionByName(rollup.select(*SILVER_COLUMNS, "frozen_on"))


def daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs over the landed quotes, after the archive load into the given bronze."""
    live = quote_bars(decode_quotes(read_input(spark, data_dir, "quote_payloads")), keep=("batch_id",))
    return replay_daily_runs(archive_over_bronze(spark, data_dir), live, read_input(spark, data_dir, "daily_summary"))
