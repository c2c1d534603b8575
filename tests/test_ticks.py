"""Bad ticks against a plain Python version, and the job's own table of them."""

import random
import statistics
from decimal import Decimal

from barworks.operators.ticks import mark_bad_ticks
from barworks.plans.ticks import set_bad_ticks_aside


def expected(rows, reach):
    """The ``seq`` of bad rows among (symbol, time, seq, price)."""
    out = set()
    for symbol in {r[0] for r in rows}:
        mine = sorted((r[1], r[2], r[3]) for r in rows if r[0] == symbol)
        for i, (_, seq, price) in enumerate(mine):
            middle = statistics.median([r[2] for r in mine[max(0, i - reach) : i + reach + 1]])
            if abs(price - middle) > abs(middle) / 2:
                out.add(seq)
    return out


def test_marks_equal_a_plain_version_for_any_block_size(spark):
    rng = random.Random(5)
    prices = ["0", "10", "10.00000001", "14.99999999", "15", "15.00000001", "20", "40", "-3"]
    rows = [(rng.choice("AAB"), rng.randrange(0, 9 * 86400, 3600), seq, Decimal(rng.choice(prices))) for seq in range(300)]
    rows.append(("C", 5, 300, Decimal(7)))
    frame = spark.createDataFrame(rows, "symbol string, t long, seq long, Close decimal(20,8)")
    frame = frame.selectExpr("symbol", "cast(timestamp_seconds(t) as timestamp_ntz) as Timestamp", "seq", "Close", "'x' as note")
    for reach, block_rows in ((10, 16), (3, 3), (10, 1 << 16)):
        got = mark_bad_ticks(frame, reach, block_rows=block_rows)
        assert got.columns == [*frame.columns, "bad"]
        found = got.collect()
        assert sorted(r.seq for r in found) == list(range(301))
        assert {r.seq for r in found if r.bad} == expected(rows, reach)
    assert mark_bad_ticks(frame.limit(0)).count() == 0


def test_bad_bars_get_their_own_table_and_clean_figures_leave_them_out(spark, scratch):
    closes = ["100"] * 6 + ["1000"] + ["102"] * 6
    lines = [(i, "f", "A", str(1700000000 + 60 * i), c, c, c, c, "1", c) for i, c in enumerate(closes)]
    lines.append((99, "g", "B", "1700000000", "5", "5", "5", "5", "1", "5"))
    columns = "seq long, src_file string, symbol string, Timestamp string, Open string, High string, Low string, Close string, Volume string, Weighted_Price string"
    (day,) = set_bad_ticks_aside(spark.createDataFrame(lines, columns), f"{scratch}/bad").collect()
    assert (day.symbol, day.bars, day.bad_bars) == ("A", 13, 1)
    assert (day.avg_price, day.clean_avg_price) == (2212 / 13, 101.0)
    assert abs(day.volatility - 900 / (2212 / 13) * 100) < 1e-9 and abs(day.clean_volatility - 2 / 101 * 100) < 1e-9
    assert [(r.seq, r.Close) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(6, Decimal(1000))]
