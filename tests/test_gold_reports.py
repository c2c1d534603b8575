"""Gold metrics and the dashboard reports, including the one-row and empty cases."""

import datetime as dt

from barworks.operators import reports
from barworks.operators.metrics import gold_metrics
from barworks.schemas import GOLD_SCHEMA
from helpers import silver


def eight_days(spark):
    rows = [("A", f"2024-01-{d:02d}", 12, 8, d * 10, 1) for d in (1, 2, 3, 5, 8, 9, 10, 20)]
    rows.append(("A", "2024-01-21", 5, 5, 0, 1))  # zero mean: volatility NULL
    return silver(spark, rows)


def test_moving_average_counts_rows_not_days(spark):
    gold = {str(r["trade_date"]): r for r in gold_metrics(eight_days(spark)).collect()}
    assert gold["2024-01-01"]["rolling_7d_avg"] == 10
    assert gold["2024-01-02"]["rolling_7d_avg"] == 15
    # the eighth row's frame excludes the first day
    assert gold["2024-01-20"]["rolling_7d_avg"] == (20 + 30 + 50 + 80 + 90 + 100 + 200) / 7
    assert gold["2024-01-21"]["daily_volatility_pct"] is None
    assert gold["2024-01-01"]["daily_volatility_pct"] == 40.0


def test_one_and_no_gold_rows(spark):
    one = gold_metrics(silver(spark, [("A", "2024-01-01", 2, 1, 4, 1)]))
    k = reports.kpi_summary(one).collect()[0]
    assert k["price_change"] == 0 and k["volatility_change"] == 0 and k["days"] == 1
    empty = spark.createDataFrame([], GOLD_SCHEMA)
    assert reports.kpi_summary(empty).count() == 0


def test_oldest_snapshot_is_the_ten_oldest_newest_first(spark):
    rows = [("A", (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), 2, 1, i + 1, 1) for i in range(12)]
    snap = reports.oldest_snapshot(gold_metrics(silver(spark, rows))).orderBy("pos").collect()
    assert [r["trade_date"].day for r in snap] == list(range(10, 0, -1))
    latest5 = reports.latest_days(gold_metrics(silver(spark, rows))).orderBy("pos").collect()
    assert [r["trade_date"].day for r in latest5] == [12, 11, 10, 9, 8]


def test_labels(spark):
    kpis = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 43125.125, -1234.5, None, 1234.5678, -0.004, 214)],
        "symbol string, trade_date date, price double, price_change double, moving_avg double, "
        "volatility double, volatility_change double, days bigint",
    )
    r = reports.kpi_labels(kpis).collect()[0]
    assert r["price_label"] == "$43,125.12"  # exact tie rounds half to even
    assert r["change_label"] == "-1,234.50"
    assert r["avg_label"] == "Calculating..."
    assert r["vol_label"] == "1234.57%"
    assert r["vol_change_label"] == "-0.00%"
    assert r["days_label"] == "214 Days"
    assert f"{43125.125:,.2f}" == "43,125.12" and f"{-0.004:.2f}" == "-0.00"


def test_series_positions_and_trend_drops_missing_averages(spark):
    s = silver(spark, [("A", "2024-01-01", 2, 1, None, 1), ("A", "2024-01-02", 2, 1, 3, 1), ("A", "2024-01-03", 2, 1, 5, 1)])
    gold = gold_metrics(s)
    trend = reports.trend_series(gold).orderBy("pos").collect()
    assert [(r["trade_date"].day, r["pos"], r["rolling_7d_avg"]) for r in trend] == [(2, 1, 3.0), (3, 2, 4.0)]
    prices = reports.price_series(gold).orderBy("pos").collect()
    assert [r["avg_price"] for r in prices] == [None, 3.0, 5.0]
    vs = reports.latest_vs_previous(gold).collect()[0]
    assert vs["price_change"] == 2.0


def test_chart_time_is_midnight_of_the_day(spark):
    gold = gold_metrics(silver(spark, [("A", "2024-01-02", 2, 1, 3, 1)]))
    row = reports.with_chart_time(reports.price_series(gold)).collect()[0]
    assert row["chart_time"] == dt.datetime(2024, 1, 2)
