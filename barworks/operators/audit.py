"""Audits of the layers: calendar gaps in silver, silver against a fresh rollup, quote landing lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.staging import stage


def calendar_gaps(silver: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each calendar day missing from silver between a symbol's first and last summarised day.

    Consecutive rows are compared with ``lag``; a gap of more than one day
    expands into its missing dates.  The window holds one row per summarised
    day of one symbol, so it stays small whatever the bar volume.
    """
    previous = F.lag("trade_date").over(Window.partitionBy(*keys).orderBy("trade_date"))
    steps = silver.select(*keys, "trade_date", previous.alias("_previous")).where(
        F.datediff("trade_date", "_previous") > 1
    )
    return steps.select(
        *keys,
        F.explode(F.sequence(F.date_add("_previous", 1), F.date_sub("trade_date", 1))).alias("missing_date"),
    )


def rollup_drift(silver: DataFrame, rollup: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Symbol-days present in both silver and a fresh rollup, with every measure side by side.

    ``matches`` is true when all four measures are equal (NULLs equal NULLs),
    which tells whether silver still reflects the bars it was built from.
    """
    measures = ("daily_high", "daily_low", "avg_price", "total_volume")
    s = silver.select(*keys, "trade_date", *[F.col(m).alias(f"silver_{m}") for m in measures])
    r = rollup.select(*keys, "trade_date", *[F.col(m).alias(f"bronze_{m}") for m in measures])
    joined = s.join(r, [*keys, "trade_date"])
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"silver_{m}").eqNullSafe(F.col(f"bronze_{m}"))
    return joined.select(
        *keys,
        "trade_date",
        *[c for m in measures for c in (f"silver_{m}", f"bronze_{m}")],
        same.alias("matches"),
    )


def landing_times(landed: DataFrame, time: str, bucket: int = 1 << 16) -> DataFrame:
    """Per ``batch_id``, ``landed_at``: the latest ``time`` in it and every earlier batch.

    There is almost a batch per payload, so the running maximum is taken within ranges of
    ``bucket`` batch ids, and carried between them by a table with a row per range.
    """
    batches = landed.groupBy("batch_id").agg(F.max(time).alias("_latest")).withColumn("_range", F.floor(F.col("batch_id") / bucket))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = batches.groupBy("_range").agg(F.max("_latest").alias("_top"))
    carried = stage(ranges.select("_range", F.max("_top").over(before).alias("_carried")), "landing-ranges")
    inside = Window.partitionBy("_range").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return batches.join(carried, "_range").select("batch_id", F.greatest(F.max("_latest").over(inside), "_carried").alias("landed_at"))


def landing_lag(quotes: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per symbol: quotes, quotes that landed after the midnight following their receipt, and the worst lag.

    A landing batch's time is the latest ingestion time of it and every
    earlier batch (batches land in id order).  A quote landing after the next
    midnight misses the daily run that would have summarised its day.
    """
    landed = landing_times(quotes, "received_at")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("landed_at"))
    next_midnight = F.date_add(F.to_date("received_at"), 1).cast("timestamp_ntz")
    return (
        quotes.join(landed, "batch_id")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("landed_at") > next_midnight).cast("long").alias("missed_next_run"),
            F.max(lag_micros / 3_600_000_000.0).alias("max_lag_hours"),
        )
    )
