"""The one-pass replay against a run-by-run simulation of the daily job."""

import datetime as dt
import random
from decimal import Decimal

from barworks.plans.replay import replay_daily_runs
from barworks.schemas import BAR_SCHEMA
from helpers import silver

LIVE_SCHEMA = "symbol string, Timestamp timestamp_ntz, Open decimal(20,8), High decimal(20,8), Low decimal(20,8), Close decimal(20,8), Volume decimal(28,8), Weighted_Price decimal(20,8), batch_id bigint"


def simulate(base, live, start_marks):
    """Run the daily job at every midnight: summarise seen days after the mark, never revisit."""
    landed, running = {}, dt.datetime.min
    for b in sorted({r[-1] for r in live}):
        running = max([running] + [r[1] for r in live if r[-1] == b])
        landed[b] = running

    def run_of(t):
        return t.date() if t == dt.datetime.combine(t.date(), dt.time()) else t.date() + dt.timedelta(days=1)

    seen_live = [(r, run_of(landed[r[-1]])) for r in live]
    first = min(run for _, run in seen_live)
    all_bars = [(r, first) for r in base] + seen_live
    marks = dict(start_marks)
    out = {}
    for run in sorted({run for _, run in all_bars}):
        visible = [r for r, seen in all_bars if seen <= run and r[1] is not None]
        days = {}
        for r in visible:
            if r[1].date() > marks.get(r[0], dt.date(1900, 1, 1)):
                days.setdefault((r[0], r[1].date()), []).append(r)
        for (sym, day), rows in days.items():
            closes = [r[5] for r in rows if r[5] is not None]
            out[(sym, day)] = (float(sum(closes)) / len(closes) if closes else None, run)
        for sym, day in days:
            marks[sym] = max(marks.get(sym, dt.date(1900, 1, 1)), day)
    return out


def test_replay_matches_simulation(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    base = [("A", start + dt.timedelta(hours=h), *[Decimal(h)] * 6) for h in range(0, 48, 5)]
    live = []
    for i in range(120):
        t = start + dt.timedelta(hours=rng.randint(0, 24 * 12), minutes=rng.randint(0, 59))
        batch = int((t - start).total_seconds() // 7200) + (rng.choice([0, 0, 0, 30]))
        price = Decimal(rng.randint(1, 50))
        live.append((rng.choice(["A", "B"]), t, price, price, price, price, Decimal(1), price, batch))
    s = silver(spark, [("B", "2024-01-03", 1, 1, 1, 1)])
    got = replay_daily_runs(
        spark.createDataFrame(base, BAR_SCHEMA), spark.createDataFrame(live, LIVE_SCHEMA), s
    ).collect()
    frozen = {(r["symbol"], r["trade_date"]): (r["avg_price"], r["frozen_on"]) for r in got if r["frozen_on"] is not None}
    want = simulate(base, live, {"B": dt.date(2024, 1, 3)})
    assert frozen.keys() == want.keys()
    for k, (avg, run) in want.items():
        assert frozen[k][1] == run
        assert abs(frozen[k][0] - avg) < 1e-9
    assert len(got) == len(want) + 1
