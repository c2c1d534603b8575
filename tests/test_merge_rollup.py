"""Range replacement, upsert, name alignment, rollup, marks and the new-days filter."""

import datetime as dt
from decimal import Decimal

import pytest

from barworks.operators.merge import UnknownColumnsError, align_by_name, replace_range, upsert_by_key
from barworks.operators.rollup import daily_rollup, high_water_mark, new_days_filter
from barworks.schemas import BAR_SCHEMA
from helpers import bars, silver, sorted_rows


def test_replace_range_bounds_inclusive_and_null_times_stay(spark):
    existing = bars(spark, [
        ("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1),  # on the lower bound: deleted
        ("A", "2024-01-02 12:00:00", 2, 2, 2, 2, 2, 2),  # inside, absent from the batch: deleted
        ("A", "2024-01-03 00:00:00", 3, 3, 3, 3, 3, 3),  # on the upper bound: deleted
        ("A", "2024-01-04 00:00:00", 4, 4, 4, 4, 4, 4),  # outside: kept
        ("A", None, 5, 5, 5, None, 5, 5),  # no time: kept
        ("B", "2024-01-02 00:00:00", 6, 6, 6, 6, 6, 6),  # other symbol: kept
        ("B", "2024-01-02 00:00:00", 6, 6, 6, 6, 6, 6),  # duplicate: kept
    ])
    batch = bars(spark, [
        ("A", "2024-01-01 00:00:00", 9, 9, 9, 9, 9, 9),
        ("A", "2024-01-03 00:00:00", 9, 9, 9, 9, 9, 9),
        ("A", "2024-01-03 00:00:00", 9, 9, 9, 9, 9, 9),
    ])
    once = replace_range(existing, batch)
    assert once.count() == 7
    assert sorted_rows(once, "Close").count((Decimal("9.00000000"),)) == 3
    twice = replace_range(once, batch)
    assert sorted_rows(twice) == sorted_rows(once)
    empty = spark.createDataFrame([], BAR_SCHEMA)
    assert sorted_rows(replace_range(existing, empty)) == sorted_rows(existing)


def test_upsert_replaces_all_measures_including_nulls(spark):
    old = silver(spark, [("A", "2024-01-01", 5, 1, 3, 10), ("A", "2024-01-02", 5, 1, 3, 10)])
    new = silver(spark, [("A", "2024-01-02", None, None, 4, None), ("B", "2024-01-02", 1, 1, 1, 1)])
    out = upsert_by_key(old, new, ("symbol", "trade_date"))
    rows = {(r["symbol"], str(r["trade_date"])): r for r in out.collect()}
    assert len(rows) == 3
    assert rows[("A", "2024-01-02")]["daily_high"] is None and rows[("A", "2024-01-02")]["avg_price"] == 4
    assert rows[("A", "2024-01-01")]["avg_price"] == 3
    assert sorted_rows(upsert_by_key(out, new, ("symbol", "trade_date"))) == sorted_rows(out)


def test_unknown_column_fails_by_name(spark):
    df = bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1)]).withColumnRenamed("Volume", "Volume_(BTC)")
    with pytest.raises(UnknownColumnsError, match=r"Volume_\(BTC\)"):
        align_by_name(df, BAR_SCHEMA)
    missing = align_by_name(df.drop("Volume_(BTC)"), BAR_SCHEMA).collect()[0]
    assert missing["Volume"] is None


def test_rollup_ignores_nulls_and_counts_duplicates(spark):
    df = bars(spark, [
        ("A", "2024-01-01 00:00:00", 1, 10, 1, 2, 1, 1),
        ("A", "2024-01-01 00:00:00", 1, 10, 1, 2, 1, 1),
        ("A", "2024-01-01 23:59:59", 1, None, 0, 5, None, 1),
        ("A", None, 1, 99, 0, 99, 99, 1),
    ])
    r = daily_rollup(df).collect()[0]
    assert str(r["trade_date"]) == "2024-01-01"
    assert r["daily_high"] == Decimal("10") and r["daily_low"] == Decimal("0")
    assert r["avg_price"] == 3.0 and r["total_volume"] == Decimal("2")


def test_marks_and_strict_new_days(spark):
    s = silver(spark, [("A", "2024-01-02", 1, 1, 1, 1)])
    b = bars(spark, [
        ("A", "2024-01-02 10:00:00", 1, 1, 1, 1, 1, 1),  # on the mark day: ignored
        ("A", "2024-01-03 00:00:00", 1, 1, 1, 1, 1, 1),
        ("B", "1900-01-01 10:00:00", 1, 1, 1, 1, 1, 1),  # on the sentinel day: ignored
        ("B", "1950-01-01 00:00:00", 1, 1, 1, 1, 1, 1),
        ("B", None, 1, 1, 1, 1, 1, 1),
    ])
    marks = {r["symbol"]: r["mark"] for r in high_water_mark(s, b.select("symbol")).collect()}
    assert marks == {"A": dt.date(2024, 1, 2), "B": dt.date(1900, 1, 1)}
    kept = sorted(str(r["Timestamp"]) for r in new_days_filter(b, high_water_mark(s, b.select("symbol"))).collect())
    assert kept == ["1950-01-01 00:00:00", "2024-01-03 00:00:00"]
