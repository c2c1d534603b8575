"""The worked example: six CSV lines through the archive, silver, gold and headline steps."""

import datetime as dt
from decimal import Decimal

from barworks.operators.reports import kpi_summary
from barworks.plans.archive import load_archive
from barworks.plans.gold import rebuild_gold
from barworks.plans.silver import refresh_silver
from barworks.sources.archive import read_archive_csv
from barworks.sources.layers import Layers

GOLDEN_CSV = """Timestamp,Open,High,Low,Close,Volume,Weighted_Price
1704067200,NaN,NaN,NaN,NaN,NaN,NaN
1704067260,100,110,90,100,2,100
1704067320,,,,,,
1704153540,100,135,100,130,1,120
1704153600,130,140,120,130,3,130
1704931200,0,0,0,0,5,0
"""


def test_golden_case(spark, scratch):
    folder = f"{scratch}/archive/GOLD-USD"
    import os

    os.makedirs(folder)
    with open(f"{folder}/part_00.csv", "w") as f:
        f.write(GOLDEN_CSV)
    lines = read_archive_csv(spark, f"{scratch}/archive/*/*.csv")
    layers = Layers(spark, f"{scratch}/layers")
    layers.ensure()
    load_archive(layers, lines)

    bronze = layers.read("bronze").orderBy("Timestamp").collect()
    assert len(bronze) == 5
    # the third CSV line copies the second, Volume included
    assert bronze[1]["Volume"] == Decimal("2") and bronze[1]["Close"] == Decimal("100")

    refresh_silver(layers)
    rebuild_gold(layers)
    gold = {r["trade_date"]: r for r in layers.read("gold").collect()}
    jan1, jan2, jan11 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 11)
    assert gold[jan1]["avg_price"] == 110 and gold[jan1]["rolling_7d_avg"] == 110
    assert abs(gold[jan1]["daily_volatility_pct"] - 40.909090909090914) < 1e-12
    assert gold[jan2]["rolling_7d_avg"] == 120
    assert abs(gold[jan2]["daily_volatility_pct"] - 15.384615384615385) < 1e-12
    # the frame counts rows, so the gap to January 11 is spanned
    assert gold[jan11]["rolling_7d_avg"] == 80 and gold[jan11]["daily_volatility_pct"] is None
    silver = {r["trade_date"]: r for r in layers.read("silver").collect()}
    assert silver[jan1]["total_volume"] == Decimal("5") and silver[jan1]["daily_high"] == Decimal("135")

    kpi = kpi_summary(layers.read("gold")).collect()[0]
    assert kpi["price"] == 0 and kpi["price_change"] == -130 and kpi["moving_avg"] == 80
    assert kpi["volatility"] is None and kpi["volatility_change"] is None and kpi["days"] == 3


def test_csv_order_follows_files_and_lines(spark, scratch):
    import os

    for name, start in (("A-USD", 0), ("B-USD", 100)):
        os.makedirs(f"{scratch}/a/{name}")
        with open(f"{scratch}/a/{name}/f.csv", "w") as f:
            f.write("Timestamp,Close\n" + "".join(f"{1704067200 + 60 * i},{start + i}\n" for i in range(50)))
    lines = read_archive_csv(spark, f"{scratch}/a/*/*.csv").orderBy("seq").collect()
    assert [r["seq"] for r in lines] == list(range(100))
    assert [r["symbol"] for r in lines[:50]] == ["A-USD"] * 50
    assert [int(r["Close"]) for r in lines] == list(range(50)) + list(range(100, 150))


def test_csv_order_survives_many_splits_per_file(spark, scratch):
    import os

    for name, lines in (("A-USD", 3000), ("B-USD", 2000)):
        os.makedirs(f"{scratch}/s/{name}")
        with open(f"{scratch}/s/{name}/f.csv", "w") as f:
            f.write("Timestamp,Close\n" + "".join(f"{1704067200 + 60 * i},{i}.125\n" for i in range(lines)))
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_archive_csv(spark, f"{scratch}/s/*/*.csv")
        assert df.rdd.getNumPartitions() > 4
        rows = df.orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
    assert [r["seq"] for r in rows] == list(range(5000))
    assert [(r["symbol"], r["Close"]) for r in rows] == [("A-USD", f"{i}.125") for i in range(3000)] + [
        ("B-USD", f"{i}.125") for i in range(2000)
    ]


def test_archive_with_an_unknown_column_fails_before_writing(spark, scratch):
    import os

    import pytest

    from barworks.operators.merge import UnknownColumnsError

    os.makedirs(f"{scratch}/bad/X-USD")
    with open(f"{scratch}/bad/X-USD/f.csv", "w") as f:
        f.write("Timestamp,Open,High,Low,Close,Volume_(BTC),Weighted_Price\n1704067260,1,1,1,1,1,1\n")
    layers = Layers(spark, f"{scratch}/layers")
    layers.ensure()
    with pytest.raises(UnknownColumnsError, match=r"Volume_\(BTC\)"):
        load_archive(layers, read_archive_csv(spark, f"{scratch}/bad/*/*.csv"))
    assert layers.read("bronze").count() == 0
