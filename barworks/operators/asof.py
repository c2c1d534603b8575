"""As-of join: for each row, the latest row of another table that is not later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame, right: DataFrame, name: str, time: str = "Timestamp", order: str = "seq", keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """``left`` with a struct ``name``: the ``right`` row of the same keys with the latest ``time`` not after its own.

    Among equal times the largest ``order`` counts.  ``name`` is NULL if there is no
    such row or the time is NULL.  Each key's rows are sorted day by day; a table
    with one row per key and day carries the last row over to later days, so no task
    holds all rows of a key.  ``right`` is read twice and should be a stored table.
    """
    found = F.struct(time, order, *[c for c in right.columns if c not in (time, order, *keys)])
    day = F.to_date(time).alias("_day")
    events = right.where(F.col(time).isNotNull()).select(*keys, day, F.col(time).alias("_time"), found.alias(name))
    rows = left.select(*keys, day, F.col(time).alias("_time"), F.struct(*left.columns).alias("_row"))

    days = events.groupBy(*keys, "_day").agg(F.max(name).alias("_last"))
    days = days.unionByName(rows.select(*keys, "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy(*keys, "_day").agg(F.max("_last").alias("_last"))
    earlier = W.partitionBy(*keys).orderBy("_day").rowsBetween(W.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", F.max("_last").over(earlier).alias("_carried"))

    # at equal times the rows to be found come first
    so_far = W.partitionBy(*keys, "_day").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(W.unboundedPreceding, 0)
    both = rows.unionByName(events, allowMissingColumns=True).withColumn(name, F.max(name).over(so_far))
    matched = both.where(F.col("_row").isNotNull()).join(carried, [*keys, "_day"], "left")
    return matched.select("_row.*", F.coalesce(name, "_carried").alias(name))
