"""Whole-job properties: keyed equals per-key, increments equal one shot, reloads change nothing."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barworks.operators.metrics import gold_metrics
from barworks.plans.archive import load_archive
from barworks.plans.silver import refresh_silver
from barworks.sources.layers import Layers
from helpers import bars, silver, sorted_rows


def random_silver(spark, seed=11):
    rng = random.Random(seed)
    rows = []
    for sym in ("A", "B", "C"):
        day = dt.date(2024, 1, 1)
        for _ in range(rng.randint(1, 25)):
            day += dt.timedelta(days=rng.randint(1, 4))
            avg = None if rng.random() < 0.1 else rng.randint(0, 50)
            rows.append((sym, day.isoformat(), rng.randint(50, 60), rng.randint(0, 50), avg, 1))
    return silver(spark, rows)


def test_keyed_gold_equals_separate_unkeyed_runs(spark):
    s = random_silver(spark)
    keyed = sorted_rows(gold_metrics(s))
    separate = []
    for sym in ("A", "B", "C"):
        one = s.where(F.col("symbol") == sym).drop("symbol")
        separate += [(sym, *r) for r in sorted_rows(gold_metrics(one, keys=()))]
    assert keyed == sorted(separate, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_silver_built_in_two_refreshes_equals_one(spark, scratch):
    rows = [("A", f"2024-01-{d:02d} {h:02d}:00:00", 1, d + h, h, d * h, 1, 1) for d in range(1, 9) for h in (1, 13)]
    rows += [("B", f"2024-01-{d:02d} 05:00:00", 1, d, 0, d, 2, 1) for d in range(3, 9)]
    early = [r for r in rows if r[1] < "2024-01-05"]
    late = [r for r in rows if r[1] >= "2024-01-05"]

    once = Layers(spark, f"{scratch}/once")
    once.ensure()
    once.append_bronze(bars(spark, rows))
    refresh_silver(once)

    twice = Layers(spark, f"{scratch}/twice")
    twice.ensure()
    twice.append_bronze(bars(spark, early))
    refresh_silver(twice)
    twice.append_bronze(bars(spark, late))
    refresh_silver(twice)
    assert sorted_rows(once.read("silver")) == sorted_rows(twice.read("silver"))


def test_loading_an_archive_twice_equals_loading_it_once(spark, scratch):
    lines = spark.createDataFrame(
        [
            (i, "f", "A" if i % 3 else "B", str(1704067200 + 3600 * i), "1", str(2 + i % 5), "1", None if i % 7 == 0 else str(1 + i % 4), "1", "1")
            for i in range(60)
        ],
        "seq bigint, src_file string, symbol string, Timestamp string, Open string, High string, Low string, "
        "Close string, Volume string, Weighted_Price string",
    )
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.append_bronze(bars(spark, [("A", "2024-01-02 00:00:00", 9, 9, 9, 9, 9, 9), ("C", "2024-01-02 00:00:00", 9, 9, 9, 9, 9, 9)]))
    load_archive(layers, lines, n=15)
    first = sorted_rows(layers.read("bronze"))
    load_archive(layers, lines, n=15)
    assert sorted_rows(layers.read("bronze")) == first
    # 15 bars each for A and B, plus C's row and A's row, which lies before A's kept span
    assert len(first) == 15 + 15 + 2
