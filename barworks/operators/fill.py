"""Forward fill in file order, per symbol, as a two-pass prefix scan.

A window over a whole symbol would send that symbol's rows to a single task,
and one busy symbol can hold a third of the archive.  Instead the order
column is cut into fixed-size buckets:

1. inside each (symbol, bucket) a window carries the last non-NULL value
   forward, so no task sorts more than ``bucket_rows`` rows of one symbol;
2. each bucket's last non-NULL value per column is aggregated
   into a small table (one row per bucket), and a window over that small
   table carries values across buckets;
3. the carried values are joined back and fill what step 1 left empty.

The result equals a single unbounded window over each symbol.  Key columns
must not be NULL (the joins match keys by equality).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.schemas import VALUE_COLUMNS
from barworks.staging import stage

DEFAULT_BUCKET_ROWS = 1 << 17
BUCKET = "_order_bucket"


def order_bucket(order: Column, bucket_rows: int) -> Column:
    """Bucket number of an ordering position: consecutive runs of ``bucket_rows`` positions."""
    return F.floor(order / F.lit(bucket_rows)).cast("long")


def forward_fill(
    df: DataFrame,
    order: str = "seq",
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = VALUE_COLUMNS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Replace each NULL in ``columns`` with the nearest earlier non-NULL value of the same keys.

    Earlier means a smaller ``order`` value; there is no distance limit and no
    rows are added or removed.  Each column is filled independently.
    """
    keys = list(keys)
    cols = [c for c in columns if c in df.columns]
    bucketed = df.withColumn(BUCKET, order_bucket(F.col(order), bucket_rows))

    upto_here = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = bucketed.select(
        *[F.col(f"`{c}`") for c in bucketed.columns if c not in cols],
        *[F.last(F.col(f"`{c}`"), ignorenulls=True).over(upto_here).alias(c) for c in cols],
    )

    # Each bucket's last non-NULL values come from partial aggregation over the
    # scan, so full rows are shuffled only once, for the windows above.
    last_in_bucket = bucketed.groupBy(*keys, BUCKET).agg(
        *[F.max_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), F.col(order))).alias(c) for c in cols]
    )
    earlier_buckets = (
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = last_in_bucket.select(
        *keys,
        BUCKET,
        *[F.last(F.col(f"`{c}`"), ignorenulls=True).over(earlier_buckets).alias(f"_carry_{i}") for i, c in enumerate(cols)],
    )

    joined = within.join(stage(carried, "carried"), [*keys, BUCKET], "left")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.col(f"`{c}`"), F.col(f"_carry_{cols.index(c)}")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(*out)
