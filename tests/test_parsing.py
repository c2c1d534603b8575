"""Parsing raw archive text: missing tokens, white space, epochs, rounding and garbage."""

import datetime as dt
from decimal import Decimal

import pytest

from barworks.sources.archive import epoch_column, parse_bars

LINE_SCHEMA = (
    "seq bigint, src_file string, symbol string, Timestamp string, Open string, High string, "
    "Low string, Close string, Volume string, Weighted_Price string"
)


def lines(spark, rows):
    return spark.createDataFrame([(i, "f", "A", *r) for i, r in enumerate(rows)], LINE_SCHEMA)


def test_missing_tokens_and_white_space(spark):
    df = lines(spark, [(" 1704067200\t", "\t1.5 ", " NaN\n", "", "nAn", "69795", "\r\n")])
    r = parse_bars(df).collect()[0]
    assert r["Timestamp"] == dt.datetime(2024, 1, 1)
    assert r["Open"] == Decimal("1.5") and r["Volume"] == Decimal("69795")
    assert r["High"] is None and r["Low"] is None and r["Close"] is None and r["Weighted_Price"] is None


def test_epochs_keep_microseconds_and_ignore_the_session_zone(spark):
    df = lines(spark, [("1695438300", None, None, None, None, None, None),
                       ("1695438300.0", None, None, None, None, None, None),
                       ("1695438300.4375679", None, None, None, None, None, None)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append([r["ts"] for r in epoch_column(df).orderBy("seq").collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0] == got[1] == got[2]
    assert got[0] == [dt.datetime(2023, 9, 23, 3, 5), dt.datetime(2023, 9, 23, 3, 5), dt.datetime(2023, 9, 23, 3, 5, 0, 437567)]


def test_prices_round_half_away_from_zero(spark):
    df = lines(spark, [("1", "0.000000005", "-0.000000005", "572973.3769173219", "0.003686759154054293", "1", "1")])
    r = parse_bars(df).collect()[0]
    assert r["Open"] == Decimal("0.00000001") and r["High"] == Decimal("-0.00000001")
    assert r["Low"] == Decimal("572973.37691732") and r["Close"] == Decimal("0.00368676")


def test_text_that_is_not_a_number_fails_the_job(spark):
    # a deliberately garbled price cell, made up for the test
    df = lines(spark, [("1704067200", "12,5", "1", "1", "1", "1", "1")])
    with pytest.raises(Exception, match="Open is not a number"):
        parse_bars(df).collect()


def test_random_lines_match_python(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(99)

    def cell():
        roll = rng.random()
        if roll < 0.1:
            return rng.choice([None, "", "NaN", "nan", " NAN "])
        digits = rng.randint(1, 17)
        text = str(rng.randint(0, 10**digits - 1)).zfill(digits)
        # at most 12 integer digits, the width of the price columns
        point = rng.randint(max(0, digits - 12), min(digits, 11))
        value = text if point == 0 else text[: len(text) - point].lstrip("0").rjust(1, "0") + "." + text[len(text) - point :]
        return value if rng.random() > 0.1 else f" {value} "

    def epoch():
        base = str(rng.randint(1688169600, 1719791999))
        return rng.choice([base, base + ".0", base + "." + str(rng.randint(0, 10**9)).zfill(9)[: rng.randint(1, 9)]])

    rows = [(epoch(), cell(), cell(), cell(), cell(), cell(), cell()) for _ in range(300)]
    got = parse_bars(lines(spark, rows)).orderBy("seq").collect()

    def py_decimal(text):
        if text is None or text.strip() == "" or text.strip().lower() == "nan":
            return None
        return Decimal(text.strip()).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)

    def py_epoch(text):
        whole, _, frac = text.partition(".")
        micros = int(whole) * 1_000_000 + int((frac + "000000")[:6])
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)

    for row, r in zip(rows, got):
        assert r["Timestamp"] == py_epoch(row[0])
        for name, text in zip(("Open", "High", "Low", "Close", "Volume", "Weighted_Price"), row[1:]):
            assert r[name] == py_decimal(text), (name, text)


def test_number_too_large_for_the_column_fails(spark):
    df = lines(spark, [("1704067200", "1", "7560864684262675", "1", "1", "1", "1")])
    with pytest.raises(Exception, match=r"High is not a number within decimal\(20,8\)"):
        parse_bars(df).collect()
