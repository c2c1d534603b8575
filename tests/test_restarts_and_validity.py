"""Loads that are repeated, cut short or late, archives that lack columns, and malformed payloads.

All payloads and bars here are made up for the tests.
"""

import datetime as dt

import pytest
from helpers import bars, silver, sorted_rows, ts
from pyspark.sql import functions as F

from barworks.operators.audit import landing_times
from barworks.operators.candles import hourly_candles
from barworks.operators.quality import QualityGateError
from barworks.plans.archive import load_archive
from barworks.plans.daily_run import run_daily, run_daily_with_quarantine
from barworks.plans.quality import prune_bronze
from barworks.plans.repair import drop_repeated_bars
from barworks.plans.silver import refresh_silver, refresh_touched_days, unsummarised_bars
from barworks.sources.layers import PERIOD, Layers
from barworks.sources.quotes import decode_quotes, quote_rejects
from barworks.sources.rosters import decode_rosters

GOOD = '{"usd":1,"usd_24h_high":2,"usd_24h_low":3,"usd_24h_vol":4}'


def bar(symbol, when, price=1):
    return (symbol, when, price, price, price, price, 1, price)


def payloads(spark, *texts):
    return spark.createDataFrame([(ts("2024-01-01 00:00:00"), i, t) for i, t in enumerate(texts)], "received_at timestamp_ntz, batch_id long, payload string")


def archive(spark, rows, columns):
    return spark.createDataFrame([(i, "f", "A", *r) for i, r in enumerate(rows)], "seq long, src_file string, symbol string, " + ", ".join(f"{c} string" for c in columns))


def test_replayed_and_partly_written_batches_count_once(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    batch = bars(spark, [bar("A", "2024-02-01 10:00:00", 10), bar("A", "2024-02-01 11:00:00", 20), bar("B", "2024-01-31 10:00:00", 5)])
    layers.append_bronze(batch.limit(1), load_id="s:0")
    refresh_touched_days(layers, batch, load_id="s:0")
    assert layers.read("bronze").count() == 3
    columns = ("Timestamp", "Open", "High", "Low", "Close", "Volume", "Weighted_Price")
    load_archive(layers, archive(spark, [("1706745600", *"111111")], columns))  # 2024-02-01 00:00
    prune_bronze(layers, dt.datetime(2024, 3, 1, 12))
    refresh_touched_days(layers, batch, load_id="s:0")
    refresh_touched_days(layers, batch, load_id="other:0")
    assert layers.read("bronze").where("Timestamp > '2024-02-01 00:00:00'").count() == 4


def test_late_bars_leave_days_before_retention_alone(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.append_bronze(bars(spark, [bar("A", "2024-01-02 10:00:00", 10), bar("A", "2024-02-10 10:00:00", 10)]))
    refresh_silver(layers)
    prune_bronze(layers, dt.datetime(2024, 3, 1))
    refresh_touched_days(layers, bars(spark, [bar("A", "2024-01-02 11:00:00", 99), bar("A", "2024-02-10 11:00:00", 20)]))
    assert {str(r.trade_date): r.avg_price for r in layers.read("silver").collect()} == {"2024-01-02": 10.0, "2024-02-10": 15.0}


def test_retention_rewrites_only_months_with_expired_rows(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("A", "2024-01-05 00:00:00"), bar("A", "2024-02-05 00:00:00"), bar("A", "2024-03-05 00:00:00"), bar("A", None)]))
    files = lambda: {r.f for r in layers.bronze_rows().select(F.input_file_name().alias("f")).distinct().collect()}
    before = files()
    prune_bronze(layers, dt.datetime(2024, 2, 1), days=30)  # nothing has expired
    assert files() == before
    prune_bronze(layers, dt.datetime(2024, 3, 10), days=30)
    assert files() < before and layers.read("bronze").count() == 2


def test_a_symbol_without_news_does_not_widen_the_silver_scan(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("OLD", "2023-01-05 00:00:00"), bar("A", "2023-01-06 00:00:00"), bar("A", "2024-03-05 00:00:00")]))
    marks = spark.createDataFrame([("OLD", dt.date(2023, 1, 5)), ("A", dt.date(2024, 1, 1))], "symbol string, mark date")
    plan = unsummarised_bars(layers, marks)
    assert plan.count() == 1
    assert "2023-01-01" not in plan._jdf.queryExecution().executedPlan().toString()


def test_an_archive_without_a_column_loads_its_bars(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    rows = [("1704067200", "1", "2", "1", "2", "5"), ("1704067260", "2", None, "1", "2", "5"), ("1704067320", "3", "3", "1", "2", "5")]
    columns = ("Timestamp", "Open", "High", "Low", "Close", "Volume")
    load_archive(layers, archive(spark, rows, columns))
    assert sorted((int(r.Open), int(r.High), r.Weighted_Price) for r in layers.read("bronze").collect()) == [(1, 2, None), (2, 2, None), (3, 3, None)]
    empty = Layers(spark, f"{scratch}/empty")
    empty.ensure()
    load_archive(empty, archive(spark, [(*r, None) for r in rows], (*columns, "Weighted_Price")))
    assert empty.read("bronze").count() == 0


def test_only_whole_json_objects_are_payloads(spark):
    text = '{"a":%s,"b":"%s"}' % (GOOD, GOOD.replace('"', '\\"'))
    twice = '{"a":%s,"a":%s}' % (GOOD, GOOD.replace("1", "7"))
    given = payloads(spark, '{"a":%s} <html>' % GOOD, '{"a":%s}{}' % GOOD, text, twice, '{"a":%s,"n":null,"l":[1]}' % GOOD, None)
    assert sorted((r.batch_id, r.symbol, int(r.usd)) for r in decode_quotes(given).collect()) == [(2, "a", 1), (3, "a", 1), (3, "a", 7), (4, "a", 1)]
    rejects = sorted((r.batch_id, r.member or "", r.reason) for r in quote_rejects(given).collect())
    assert rejects == [(0, "", "unparsable"), (1, "", "unparsable"), (2, "b", "incomplete"), (4, "l", "incomplete"), (4, "n", "incomplete"), (5, "", "unparsable")]
    assert [r.parsed for r in decode_rosters(payloads(spark, '{"number":1} x', '{"number":1}')).collect()] == [False, True]


def test_odd_figures_do_not_stop_a_load(spark):
    odd = [GOOD.replace(":1,", f":{x},") for x in ("1234567890123", '"NaN"', "1e999", '"n/a"', "-5", '"Infinity"')]
    given = payloads(spark, *['{"a":%s,"b":%s}' % (GOOD, o) for o in odd])
    got = sorted((r.batch_id, r.usd and int(r.usd)) for r in decode_quotes(given).where("symbol = 'b'").collect())
    assert got == [(1, None), (2, None), (3, None), (4, -5), (5, None)]  # beyond any double counts as text
    assert decode_quotes(given).where("symbol = 'a'").count() == len(odd)
    assert sorted((r.batch_id, r.member, r.reason) for r in quote_rejects(given).collect()) == [(0, "b", "out of range")]


def test_daily_run_past_the_gate_by_quarantine(spark, scratch):
    columns = ("Timestamp", "Open", "High", "Low", "Close", "Volume", "Weighted_Price")
    lines = archive(spark, [("1717286400", *"222222")], columns)  # 2024-06-02
    start = [bar("A", "2024-06-03 00:00:00", 4), bar("A", "2024-06-03 01:00:00", None), bar("B", None, None), bar("C", "2024-01-01 00:00:00", 3)]
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, start))
    quotes = payloads(spark, '{"A":%s}' % GOOD)
    with pytest.raises(QualityGateError, match="2 bronze rows"):
        run_daily(layers, lines, quotes, dt.datetime(2024, 7, 1), enforce_gate=True)
    layers = Layers(spark, f"{scratch}/second")
    layers.append_bronze(bars(spark, start))
    got = {r.symbol: r for r in run_daily_with_quarantine(layers, lines, quotes, dt.datetime(2024, 7, 1)).collect()}
    counts = {s: (r.quarantined, r.expired, r.bronze_rows, r.silver_days) for s, r in got.items()}
    assert counts == {"A": (1, 1, 2, 3), "B": (1, 0, 0, 0), "C": (0, 1, 0, 1)}
    assert (str(got["A"].trade_date), got["A"].price, got["B"].price) == ("2024-06-03", 4.0, None)


def test_repeated_bars_are_removed_once(spark, scratch):
    layers = Layers(spark, scratch)
    rows = [bar("A", "2024-01-05 00:00:00"), bar("A", "2024-01-05 00:00:00", 2), bar("A", None, None)]
    layers.append_bronze(bars(spark, rows + rows[:1] + rows[2:]))
    for _ in range(2):
        drop_repeated_bars(layers)
        assert sorted_rows(layers.read("bronze")) == sorted_rows(bars(spark, rows))


def test_running_landing_time_over_many_buckets(spark):
    rows = [(i * 37 % 101, dt.datetime(2024, 1, 1) + dt.timedelta(hours=(i * 53) % 97)) for i in range(300)]
    got = {r.batch_id: r.landed_at for r in landing_times(spark.createDataFrame(rows, "batch_id long, t timestamp_ntz"), "t", bucket=7).collect()}
    assert got == {b: max(t for x, t in rows if x <= b) for b, _ in rows}


def test_candles_take_open_and_close_by_time_then_file_order(spark):
    rows = [(5, "10:30:00", 7), (1, "10:00:00", 3), (2, "10:00:00", 4), (9, "10:30:00", 8), (3, "11:00:00", 1)]
    frame = bars(spark, [bar("A", f"2024-01-01 {t}", p) for _, t, p in rows]).join(
        spark.createDataFrame([(i, ts(f"2024-01-01 {t}"), p) for i, t, p in rows], "seq long, Timestamp timestamp_ntz, p int"), "Timestamp"
    ).where("p = Open")
    first, second = sorted(hourly_candles(frame).collect(), key=lambda r: r.hour)
    assert (str(first.hour), int(first.open), int(first.high), int(first.low), int(first.close), int(first.volume), first.vwap, first.bars) == ("2024-01-01 10:00:00", 3, 8, 3, 8, 4, 5.5, 4)
    assert (int(second.open), second.bars) == (1, 1)
