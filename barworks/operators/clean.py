"""Cleaning steps of the archive batch: drop incomplete bars, keep the tail, find bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.fill import BUCKET, DEFAULT_BUCKET_ROWS, order_bucket
from barworks.schemas import VALUE_COLUMNS
from barworks.staging import deal, stage


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Keep only rows where none of ``columns`` is NULL (a gap in any one column drops the row)."""
    return df.na.drop(how="any", subset=[c for c in columns if c in df.columns])


def tail_rows(
    df: DataFrame,
    n: int | None,
    order: str = "seq",
    keys: Sequence[str] = ("symbol",),
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per key, the ``n`` rows with the largest ``order`` (all rows when fewer, or when n is None).

    The order column is cut into buckets.  Bucket sizes per key (a small
    table) tell which buckets lie wholly inside the last ``n`` rows and how
    many rows the one straddling bucket contributes, so only that bucket is
    ranked, and no task ranks more than ``bucket_rows`` rows of one key.
    Key columns must not be NULL.
    """
    if n is None:
        return df
    keys = list(keys)
    bucketed = df.withColumn(BUCKET, order_bucket(F.col(order), bucket_rows))
    sizes = bucketed.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    newer = Window.partitionBy(*keys).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        sizes.withColumn("_newer", F.coalesce(F.sum("_size").over(newer), F.lit(0)))
        .where(F.col("_newer") < F.lit(n))
        .select(*keys, BUCKET, "_size", (F.lit(n) - F.col("_newer")).alias("_need"))
    )
    joined = bucketed.join(stage(plan, "tail-buckets"), [*keys, BUCKET], "inner").repartition(*keys, BUCKET)
    rank = F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(F.desc(order)))
    kept = joined.withColumn("_rank", rank).where(
        (F.col("_need") >= F.col("_size")) | (F.col("_rank") <= F.col("_need"))
    )
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])


def batch_bounds(batch: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "Timestamp") -> DataFrame:
    """Earliest and latest bar time per key in a batch; keys without rows give no row."""
    return batch.where(F.col(ts).isNotNull()).groupBy(*keys).agg(
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts")
    )


def fill_drop_tail(
    bars: DataFrame,
    n: int | None,
    order: str = "seq",
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = VALUE_COLUMNS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """``tail_rows(drop_incomplete_rows(forward_fill(bars)), n)`` in one pass that shuffles only kept rows.

    After a forward fill a column is non-NULL from its first non-NULL value
    onwards, so the complete rows of a key are exactly those at or after
    ``start``, the latest of the columns' first non-NULL positions: a suffix
    in file order.  The last ``n`` complete rows are then the rows ranked
    within the last ``n`` of all rows that also lie at or after ``start``.
    One aggregate per (key, bucket) gives the bucket sizes, each column's
    last and first non-NULL values, and from those (a small table) which
    buckets are kept, how many rows the straddling bucket gives, the values
    carried into each bucket, and ``start``.  Only the kept buckets go
    through the shuffle and the fill window, so a load that keeps a short
    tail of a long archive moves little data.  Key columns must not be NULL.
    """
    keys = list(keys)
    cols = [c for c in columns if c in bars.columns]
    order_col = F.col(order)
    bucketed = bars.withColumn(BUCKET, order_bucket(order_col, bucket_rows))
    stats = bucketed.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("_size"),
        F.max(order_col).alias("_last_pos"),
        *[F.max_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), order_col)).alias(f"_last_{i}") for i, c in enumerate(cols)],
        *[F.min(F.when(F.col(f"`{c}`").isNotNull(), order_col)).alias(f"_first_{i}") for i, c in enumerate(cols)],
    )
    newer = Window.partitionBy(*keys).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    firsts = [F.min(f"_first_{i}").over(whole) for i in range(len(cols))]
    start = F.when(F.greatest(*[f.isNull() for f in firsts], F.lit(False)), F.lit(None)).otherwise(F.greatest(*firsts, F.lit(None).cast("long")))
    plan = stats.select(
        *keys,
        BUCKET,
        "_size",
        "_last_pos",
        F.coalesce(F.sum("_size").over(newer), F.lit(0)).alias("_newer"),
        *[F.last(f"_last_{i}", ignorenulls=True).over(earlier).alias(f"_carry_{i}") for i in range(len(cols))],
        start.alias("_start"),
    )
    keep = F.col("_start").isNotNull() & (F.col("_last_pos") >= F.col("_start"))
    if n is not None:
        keep = keep & (F.col("_newer") < F.lit(n))
        need = F.lit(n) - F.col("_newer")
    else:
        need = F.col("_size")
    # stored, the plan's true size is known: it is small and broadcast, and the
    # scan starts at the lowest kept bucket
    plan = stage(plan.where(keep).withColumn("_need", need), "fill-buckets")
    lowest, rows = plan.agg(F.min(BUCKET), F.sum("_size")).first()
    if lowest is not None:
        bucketed = bucketed.where(order_col >= F.lit(lowest * bucket_rows))

    # Hash the kept rows on (key, bucket) explicitly: a partitioning on the key
    # alone also satisfies the windows below, and would put a whole busy key
    # into one task.
    joined = deal(bucketed.join(plan, [*keys, BUCKET], "inner"), rows or 0, *keys, BUCKET)
    upto_here = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = joined.select(
        *[F.col(f"`{c}`") for c in bars.columns if c not in cols],
        *[
            F.coalesce(F.last(F.col(f"`{c}`"), ignorenulls=True).over(upto_here), F.col(f"_carry_{i}")).alias(c)
            for i, c in enumerate(cols)
        ],
        "_start",
        "_size",
        "_need",
        # kept buckets are whole, so their size tells a row's place from the end without a second sort
        (F.col("_size") + 1 - F.row_number().over(upto_here)).alias("_rank"),
    )
    kept = filled.where(
        (F.col(order) >= F.col("_start")) & ((F.col("_need") >= F.col("_size")) | (F.col("_rank") <= F.col("_need")))
    )
    return kept.select(*[F.col(f"`{c}`") for c in bars.columns])


def complete_row_counts(
    bars: DataFrame,
    order: str = "seq",
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Per key, how many rows survive a forward fill followed by the incomplete-row drop.

    After the fill a row is complete exactly when it lies at or after every
    column's first non-NULL position, so two aggregates answer it without a
    window or any per-row fill.  Keys with no complete row count 0.
    """
    keys = list(keys)
    cols = [c for c in columns if c in bars.columns]
    firsts = bars.groupBy(*keys).agg(
        *[F.min(F.when(F.col(f"`{c}`").isNotNull(), F.col(order))).alias(f"_first_{i}") for i, c in enumerate(cols)]
    )
    any_missing = F.greatest(*[F.col(f"_first_{i}").isNull() for i in range(len(cols))], F.lit(False))
    start = F.when(any_missing, F.lit(None)).otherwise(
        F.greatest(*[F.col(f"_first_{i}") for i in range(len(cols))], F.lit(None).cast("long"))
    )
    starts = firsts.select(*keys, start.alias("_start"))
    counted = bars.join(stage(starts, "starts"), keys).groupBy(*keys).agg(
        F.count_if(F.col(order) >= F.col("_start")).cast("long").alias("complete_rows")
    )
    return counted
