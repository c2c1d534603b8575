"""Bad ticks: bars whose price stands far apart from the bars around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.staging import stage

BLOCK_ROWS = 1 << 16


def numbered(df: DataFrame, name: str, keys: Sequence[str] = ("symbol",), time: str = "Timestamp", order: str = "seq") -> DataFrame:
    """``df`` with each row's place (from 0) among its keys' rows by ``time``, then ``order``, as column ``name``.

    Rows are sorted day by day; a table of days says how many rows came before each
    day, so no task holds all rows of a key.  ``df`` is read twice and should be a stored table.
    """
    dated = df.withColumn("_day", F.to_date(time))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(F.count("*").alias("_rows"))
    before = stage(days.select(*keys, "_day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")), "day-places")
    in_day = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(time, order))
    placed = dated.withColumn("_place", in_day).join(before, [*keys, "_day"])
    return placed.select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias(name))


def mark_bad_ticks(
    bars: DataFrame, reach: int = 10, price: str = "Close", keys: Sequence[str] = ("symbol",), order: str = "seq", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``bars`` with a column ``bad``: the price differs from the median around it by more than half of that median.

    The median is that of the bar itself, up to ``reach`` bars before and up to ``reach``
    after it in time, across days; the comparison is exact.  A run of ``reach`` + 1 or more bars on a new price
    level is therefore not bad.  Bars must have a time and a price.

    Each key's bars are cut into blocks of ``block_rows`` that also hold the ``reach`` bars on either side.
    """
    if block_rows < reach:
        raise ValueError("a block must hold at least as many rows as a bar's surroundings reach")
    places = numbered(bars, "_at", keys, order=order)
    home = F.floor(F.col("_at") / block_rows)
    # the bars near an edge of their block are needed in the next one as well
    blocks = F.array_distinct(F.array(home, F.floor((F.col("_at") - reach) / block_rows), F.floor((F.col("_at") + reach) / block_rows)))
    spread = places.select("*", home.alias("_home"), F.explode(blocks).alias("_block"))
    around = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(-reach, reach)
    prices = spread.withColumn("_near", F.sort_array(F.collect_list(price).over(around))).where("_home = _block")
    count = F.size("_near")
    # the two middle prices, the same one twice for an odd number
    middles = F.get("_near", F.floor((count - 1) / 2).cast("int")) + F.get("_near", F.floor(count / 2).cast("int"))
    return prices.select(*bars.columns, (2 * F.abs(2 * F.col(price) - middles) > F.abs(middles)).alias("bad"))
