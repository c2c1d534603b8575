"""Tables that change in one step, and jobs that are cut short.  All bars here are made up for the tests."""

import datetime as dt
import random

import pytest
from helpers import bars, silver, sorted_rows
from pyspark.sql import functions as F

from barworks.operators.quality import null_price_gate
from barworks.operators.rollup import daily_rollup
from barworks.plans import gold
from barworks.plans.archive import replace_bronze_range
from barworks.plans.daily_run import quarantine_null_close, run_daily_in_steps
from barworks.plans.late_days import add_late_bars, summarise_history
from barworks.plans.quality import prune_bronze
from barworks.sources.layers import Layers


def bar(symbol, when, price=1):
    return (symbol, when, price, price, price, price, 1, price)


class Stop(Exception):
    pass


def stop_at(monkeypatch, table, name):
    def stopped(*args, **kwargs):
        raise Stop

    monkeypatch.setattr(table, name, stopped)


def test_a_replacement_that_stops_halfway_leaves_the_old_rows(spark, scratch, monkeypatch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("A", f"2024-0{m}-10 00:00:00") for m in range(1, 6)] + [bar("A", None)]))
    before = sorted_rows(layers.read("bronze"))
    batch = bars(spark, [bar("A", "2024-02-01 00:00:00", 2), bar("A", "2024-04-30 00:00:00", 2), bar("A", None, 2)])
    stop_at(monkeypatch, layers.tables["bronze"], "_commit")  # all files are written, none is listed
    for change in (lambda: replace_bronze_range(layers, batch), lambda: prune_bronze(layers, dt.datetime(2024, 5, 1))):
        with pytest.raises(Stop):
            change()
        assert sorted_rows(Layers(spark, scratch).read("bronze")) == before
    monkeypatch.undo()
    running = layers.read("bronze")
    replace_bronze_range(layers, batch)
    assert sorted_rows(running) == before  # a query that began before the change
    assert sorted_rows(layers.read("bronze"), "Close") == sorted_rows(bars(spark, [bar("A", None, x) for x in (1, 1, 1, 2, 2, 2)]), "Close")


def test_rows_outside_the_replaced_months_are_refused(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("A", "2024-01-10 00:00:00")]))
    with pytest.raises(ValueError, match="outside"):
        layers.replace_bronze_months(bars(spark, [bar("A", "2024-02-10 00:00:00")]), [dt.date(2024, 1, 1)])
    assert layers.read("bronze").count() == 1


def test_ten_years_are_pruned_without_a_job_per_month(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("A", f"{y}-{m:02}-10 00:00:00") for y in range(2014, 2024) for m in range(1, 13)]))
    spark.sparkContext.setJobGroup("prune", "prune")
    try:
        prune_bronze(layers, dt.datetime(2024, 1, 5))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("prune")
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert [str(r.Timestamp) for r in layers.read("bronze").collect()] == ["2023-12-10 00:00:00"]
    assert len(jobs) < 15
    # the expired bars are gone from the files too
    assert spark.read.parquet(f"{scratch}/bronze").where("Timestamp < '2023-12-01'").count() == 0


def test_kept_counts_equal_a_scan(spark, scratch):
    layers = Layers(spark, scratch)

    def same():
        assert layers.missing_closes() == null_price_gate(layers.read("bronze")).first()["null_close"]
        return layers.missing_closes()

    rows = [bar("A", f"2024-0{m}-10 00:00:00", None if m % 2 else 1) for m in range(1, 6)] + [bar("A", None, None)]
    layers.append_bronze(bars(spark, rows))
    assert same() == 4
    replace_bronze_range(layers, bars(spark, [bar("A", "2024-03-01 00:00:00", 1), bar("A", "2024-03-20 00:00:00", None)]))
    assert same() == 4
    prune_bronze(layers, dt.datetime(2024, 3, 10))
    assert same() == 3
    assert quarantine_null_close(layers).count() == 3 and same() == 0


def test_late_bars_correct_days_whose_bars_are_gone(spark, scratch):
    rng = random.Random(4)
    make = lambda n: [bar(rng.choice("AB"), f"2024-0{rng.randint(1, 6)}-0{rng.randint(1, 3)} 10:{rng.randint(0, 59):02}:00", rng.choice([None, *range(1, 9)])) for _ in range(n)]
    old, late = make(60), [make(10) for _ in range(3)]
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.append_bronze(bars(spark, old))
    summarise_history(layers)
    prune_bronze(layers, dt.datetime(2024, 6, 30))
    for i in (2, 0, 1, 0):  # any order, one load twice
        add_late_bars(layers, bars(spark, late[i]), f"late-{i}")
    assert sorted_rows(layers.read("silver")) == sorted_rows(daily_rollup(bars(spark, old + sum(late, []))))
    # a summary without stored sums is left alone
    layers.upsert_silver(silver(spark, [("C", "2024-01-01", 9, 1, 5, 10)]))
    add_late_bars(layers, bars(spark, [bar("C", "2024-01-01 01:00:00", 100)]), "late-c")
    assert layers.read("silver").where("symbol = 'C'").first().avg_price == 5.0


def test_gold_refresh_equals_a_rebuild(spark, scratch):
    rng = random.Random(8)
    layers = Layers(spark, scratch)
    day = lambda i: str(dt.date(2024, 1, 1) + dt.timedelta(days=i))
    rows = {(s, day(i)): rng.randint(1, 50) for s in "AB" for i in rng.sample(range(90), 40)}
    frame = lambda rows: silver(spark, [(s, d, v + 1, v - 1, v or None, 1) for (s, d), v in rows.items()])
    layers.overwrite("silver", frame(rows))
    gold.rebuild_gold(layers)
    for _ in range(2):
        changes = {(rng.choice("ABC"), day(rng.randrange(95))): rng.randint(0, 50) for _ in range(4)}
        before = {(r.symbol, r.trade_date): r for r in layers.read("gold").collect()}
        layers.upsert_silver(frame(changes))
        listed = gold.refresh_gold(layers, frame(changes)).collect()
        want = gold.gold_metrics(layers.read("silver"))
        assert sorted_rows(layers.read("gold")) == sorted_rows(want)
        assert len(listed) <= 7 * len(changes)
        for r in listed:
            old = before.get((r.symbol, r.trade_date))
            assert r.inserted == (old is None) and r.old_avg_price == (old and old.avg_price)


@pytest.mark.parametrize("broken", ["archive_load", "live_quote_load", "quarantine", "silver_refresh", "retention_prune"])
def test_a_run_goes_on_behind_its_last_finished_step(spark, scratch, broken):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [bar("A", "2024-06-20 00:00:00"), bar("A", "2024-06-21 00:00:00", None), bar("A", "2024-01-01 00:00:00")]))
    columns = ("Timestamp", "Open", "High", "Low", "Close", "Volume", "Weighted_Price")
    lines = spark.createDataFrame([(0, "f", "B", "1718841600", *"222222")], "seq long, src_file string, symbol string, " + ", ".join(f"{c} string" for c in columns))
    quote = '{"A": {"usd": 3, "usd_24h_high": 3, "usd_24h_low": 3, "usd_24h_vol": 1}}'
    payloads = spark.createDataFrame([(dt.datetime(2024, 6, 22), 1, quote)], "received_at timestamp_ntz, batch_id long, payload string")
    ran = []

    def around(name, step):
        def run():
            ran.append(name)
            step()
            if name == broken and ran.count(name) < 3:
                raise Stop  # after its work is done

        return run

    go = lambda: run_daily_in_steps(layers, lines, payloads, dt.datetime(2024, 7, 1), around=around)
    with pytest.raises(Stop):
        go()
    rows = go().collect()
    assert len(ran) == 9 + 2 and ran.count(broken) == 3
    assert (rows[-1].bronze_rows, rows[-1].quarantine_rows, rows[-1].silver_rows, rows[-1].gold_rows) == (3, 1, 4, 4)
    assert layers.read("bronze").where(F.col("Close") == 3).count() == 1
