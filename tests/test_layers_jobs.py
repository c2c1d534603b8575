"""Jobs that write the layer tables: loads, range replacement, retention, silver refreshes, the daily run."""

import datetime as dt
from decimal import Decimal

import pytest

from barworks.operators.merge import UnknownColumnsError
from barworks.plans.archive import replace_bronze_range
from barworks.plans.daily_run import run_daily
from barworks.plans.quality import prune_bronze
from barworks.plans.silver import refresh_silver, refresh_touched_days
from barworks.sources.layers import Layers
from helpers import bars, silver, sorted_rows


def test_ensure_is_idempotent_and_keeps_rows(spark, scratch):
    layers = Layers(spark, scratch)
    assert layers.ensure() == ["bronze", "silver", "gold"]
    layers.append_bronze(bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1)]))
    assert layers.ensure() == []
    assert {r["layer"]: r["rows"] for r in layers.counts().collect()} == {"bronze": 1, "silver": 0, "gold": 0}


def test_append_rejects_unknown_columns_before_writing(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    bad = bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1)]).withColumnRenamed("Volume", "Volume_(base)")
    with pytest.raises(UnknownColumnsError):
        layers.append_bronze(bad)
    assert layers.read("bronze").count() == 0


def test_range_replacement_rewrites_touched_months_and_empties_them(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [
        ("A", "2024-01-10 00:00:00", 1, 1, 1, 1, 1, 1),
        ("A", "2024-02-10 00:00:00", 1, 1, 1, 1, 1, 1),  # its month ends up empty
        ("A", "2024-03-31 00:00:00", 1, 1, 1, 1, 1, 1),
        ("A", None, 1, 1, 1, None, 1, 1),
    ]))
    batch = bars(spark, [("A", "2024-01-20 00:00:00", 2, 2, 2, 2, 2, 2), ("A", "2024-03-01 00:00:00", 2, 2, 2, 2, 2, 2)])
    replace_bronze_range(layers, batch)
    replace_bronze_range(layers, batch)
    got = sorted_rows(layers.read("bronze"), "Timestamp", "Close")
    assert [(str(t), c) for t, c in got] == [
        ("2024-01-10 00:00:00", Decimal("1.00000000")),
        ("2024-01-20 00:00:00", Decimal("2.00000000")),
        ("2024-03-01 00:00:00", Decimal("2.00000000")),
        ("2024-03-31 00:00:00", Decimal("1.00000000")),
        ("None", None),
    ]


def test_retention_keeps_the_cutoff_row_and_null_times(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [
        ("A", "2024-05-16 00:00:00", 1, 1, 1, 1, 1, 1),  # exactly at the cutoff
        ("A", "2024-05-15 23:59:59", 1, 1, 1, 1, 1, 1),
        ("A", "2023-01-01 00:00:00", 1, 1, 1, 1, 1, 1),
        ("A", None, 1, 1, 1, 1, 1, 1),
    ]))
    prune_bronze(layers, dt.datetime(2024, 6, 15))
    assert sorted(str(r["Timestamp"]) for r in layers.read("bronze").collect()) == ["2024-05-16 00:00:00", "None"]


def test_silver_refresh_ignores_the_mark_day_and_touched_refresh_revisits_it(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.overwrite("silver", silver(spark, [("A", "2024-01-02", 1, 1, 1, 1)]))
    layers.append_bronze(bars(spark, [
        ("A", "2024-01-02 10:00:00", 5, 5, 5, 5, 5, 5),
        ("A", "2024-01-03 10:00:00", 7, 7, 7, 7, 7, 7),
    ]))
    refresh_silver(layers)
    refresh_silver(layers)
    rows = {str(r["trade_date"]): r["avg_price"] for r in layers.read("silver").collect()}
    assert rows == {"2024-01-02": 1.0, "2024-01-03": 7.0}
    late = bars(spark, [("A", "2024-01-02 11:00:00", 9, 9, 9, 9, 9, 9)])
    refresh_touched_days(layers, late, load_id="late-1")
    refresh_touched_days(layers, late, load_id="late-1")  # a replay does not count twice
    rows = {str(r["trade_date"]): r["avg_price"] for r in layers.read("silver").collect()}
    assert rows == {"2024-01-02": 7.0, "2024-01-03": 7.0}


def test_daily_run_stops_at_a_failed_gate(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.overwrite("silver", silver(spark, [("A", "2024-01-01", 1, 1, 1, 1)]))
    lines = spark.createDataFrame(
        [(0, "f", "A", "1704153600", "1", "2", "1", "1", "1", "1")],
        "seq bigint, src_file string, symbol string, Timestamp string, Open string, High string, Low string, Close string, Volume string, Weighted_Price string",
    )
    quote = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 5), 1, "p", '{"A": {"usd": null, "usd_24h_high": 1, "usd_24h_low": 1, "usd_24h_vol": 1}}')],
        "received_at timestamp_ntz, batch_id bigint, poller string, payload string",
    )
    summary = run_daily(layers, lines, quote, as_of=dt.datetime(2024, 1, 3)).collect()[0]
    assert (summary["null_close"], summary["passed"]) == (1, False)
    assert (summary["bronze_rows"], summary["silver_rows"], summary["gold_rows"]) == (2, 1, 0)


def test_daily_run_end_to_end_when_the_gate_passes(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.overwrite("silver", silver(spark, [("A", "2024-01-01", 1, 1, 1, 1)]))
    layers.overwrite("gold", spark.createDataFrame(
        [("A", dt.date(2023, 12, 31), 5.0, 5.0, None)],
        "symbol string, trade_date date, avg_price double, rolling_7d_avg double, daily_volatility_pct double",
    ))
    day = 86400
    lines = spark.createDataFrame(
        [(i, "f", "A", str(1704067200 + day + 3600 * i), "1", "3", "1", str(2 + i), "1", "1") for i in range(30)],
        "seq bigint, src_file string, symbol string, Timestamp string, Open string, High string, Low string, Close string, Volume string, Weighted_Price string",
    )
    quote = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5, 5), 1, "p", '{"A": {"usd": 9, "usd_24h_high": 9, "usd_24h_low": 9, "usd_24h_vol": 1}}')],
        "received_at timestamp_ntz, batch_id bigint, poller string, payload string",
    )
    summary = run_daily(layers, lines, quote, as_of=dt.datetime(2024, 2, 2, 12), n=20).collect()[0]
    assert (summary["null_close"], summary["passed"]) == (0, True)
    # 20 archive bars from 2024-01-02 10:00 to 2024-01-03 05:00, then the quote on 2024-01-05
    days = {str(r["trade_date"]): r["avg_price"] for r in layers.read("silver").collect()}
    assert set(days) == {"2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"}
    assert days["2024-01-05"] == 9.0
    assert summary["silver_rows"] == 4 and summary["gold_rows"] == 4
    # retention at 2024-02-02 12:00 keeps bars from 2024-01-03 12:00 on: only the quote
    assert summary["bronze_rows"] == 1
    audit = spark.read.parquet(f"{scratch}/audit").collect()
    assert [(str(r["trade_date"]), r["avg_price"]) for r in audit] == [("2023-12-31", 5.0)]


def test_touched_refresh_keeps_days_before_the_recompute_limit(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.overwrite("silver", silver(spark, [("A", "2024-01-01", 9, 1, 5, 10), ("A", "2024-01-05", 9, 1, 5, 10)]))
    late = bars(spark, [("A", "2024-01-01 10:00:00", 2, 2, 2, 2, 2, 2), ("A", "2024-01-05 10:00:00", 3, 3, 3, 3, 3, 3)])
    refresh_touched_days(layers, late, recompute_from=dt.date(2024, 1, 3))
    rows = {str(r["trade_date"]): r["avg_price"] for r in layers.read("silver").collect()}
    assert rows == {"2024-01-01": 5.0, "2024-01-05": 3.0}
    assert layers.read("bronze").count() == 2


def test_layers_as_sql_views(spark, scratch):
    layers = Layers(spark, scratch)
    layers.ensure()
    layers.append_bronze(bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1), ("B", "2024-01-02 00:00:00", 1, 1, 1, None, 1, 1)]))
    assert layers.register_views("t_") == ["t_bronze", "t_silver", "t_gold"]
    got = spark.sql("SELECT symbol, count(*) AS n FROM t_bronze WHERE Close IS NOT NULL GROUP BY symbol").collect()
    assert [(r["symbol"], r["n"]) for r in got] == [("A", 1)]
    layers.append_bronze(bars(spark, [("A", "2024-01-03 00:00:00", 1, 1, 1, 1, 1, 1)]))
    spark.catalog.refreshTable("t_bronze")
    assert spark.sql("SELECT count(*) FROM t_bronze").first()[0] == 3


def test_range_replacement_appends_batch_rows_without_a_time(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [("A", "2024-01-10 00:00:00", 1, 1, 1, 1, 1, 1)]))
    batch = bars(spark, [("A", "2024-01-10 00:00:00", 2, 2, 2, 2, 2, 2), ("A", None, 3, 3, 3, 3, 3, 3)])
    replace_bronze_range(layers, batch)
    got = sorted_rows(layers.read("bronze"), "Timestamp", "Close")
    assert [(str(t), c) for t, c in got] == [("2024-01-10 00:00:00", Decimal("2.00000000")), ("None", Decimal("3.00000000"))]
