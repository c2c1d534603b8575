"""The as-of join on small made-up rows, and the history backfill run twice."""

from barworks.operators.asof import latest_before
from barworks.plans.backfill import backfill_history
from barworks.sources.layers import Layers
from helpers import bars, silver, sorted_rows, ts


def test_latest_earlier_row_counts_across_days_and_ties(spark):
    quotes = [("A", "2024-01-01 00:00"), ("A", "2024-01-02 10:00"), ("A", "2024-01-02 10:00"), ("A", "2024-01-05 00:00"), ("B", "2024-01-05 00:00"), ("A", None)]
    prices = [("A", "2024-01-01 09:00", 1, 1), ("A", "2024-01-02 10:00", 3, 3), ("A", "2024-01-02 10:00", 2, 2), ("A", "2024-01-02 11:00", 4, 4)]
    left = spark.createDataFrame([(s, ts(t)) for s, t in quotes], "symbol string, Timestamp timestamp_ntz")
    right = spark.createDataFrame([(s, ts(t), n, p) for s, t, n, p in prices], "symbol string, Timestamp timestamp_ntz, seq long, price int")
    got = sorted_rows(latest_before(left, right, "bar"), "symbol", "Timestamp", "bar.price")
    want = [("A", ts("2024-01-01"), None), *[("A", ts("2024-01-02 10:00"), 3)] * 2, ("A", ts("2024-01-05"), 4), ("A", None, None), ("B", ts("2024-01-05"), None)]
    assert got == want
    assert latest_before(left, right.limit(0), "bar").where("bar is not null").count() == 0


def test_backfill_recomputes_covered_days_only_and_can_be_repeated(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [("A", "2024-01-02 12:00", 9, 9, 9, 9, 1, 9), ("A", "2024-01-01 12:00", 5, 5, 5, 5, 1, 5)]))
    layers.overwrite("silver", silver(spark, [("A", "2024-01-01", 7, 7, 7, 1), ("A", "2024-01-02", 8, 8, 8, 1)]))
    line = "seq long, src_file string, symbol string, Timestamp string, Open string, High string, Low string, Close string, Volume string, Weighted_Price string"
    lines = spark.createDataFrame([(1, "a.csv", "A", "1704153600", *["3"] * 6)], line)  # 2024-01-02 00:00
    backfill_history(layers, lines)
    first = sorted_rows(layers.read("gold"), "trade_date", "avg_price")
    assert [price for _, price in first] == [7.0, 6.0]
    backfill_history(layers, lines)
    assert sorted_rows(layers.read("gold"), "trade_date", "avg_price") == first
