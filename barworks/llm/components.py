"""Connected components of a large graph by repeated joins; no component is ever gathered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected ``a``-``b`` edges, each ``node`` with the smallest node of its component as ``root``.

    Rounds of two steps shrink the graph to stars: every node first hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The number of
    rounds grows with the logarithm of a component's size.  Each round is written to
    the checkpoint folder.  Loops and repeated edges do no harm; nodes without an
    edge to another node don't appear.
    """
    now = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        # a > b in every edge; least(b) of a node's neighbours and itself is its new root
        both = now.union(now.select("b", "a"))
        low = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(low, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("hub"))
        small = small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        now = staged(small.filter("a <> b").distinct(), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
