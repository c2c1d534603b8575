"""Quote and roster payload decoding, rejects, the roster fallback and the fan-out."""

import datetime as dt
from decimal import Decimal

from barworks.operators.records import roster_fallback, roster_fanout
from barworks.sources.quotes import decode_quotes, quote_bars, quote_rejects
from barworks.sources.rosters import decode_rosters

AT = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)


def payloads(spark, texts):
    return spark.createDataFrame([(AT, i, "poll", t) for i, t in enumerate(texts)], "received_at timestamp_ntz, batch_id bigint, poller string, payload string")


def test_absent_field_drops_member_null_field_keeps_it(spark):
    texts = [
        '{"AAA-USD": {"usd": 1.234560e-05, "usd_24h_high": 2, "usd_24h_low": 1, "usd_24h_vol": 572973.37691732195}}',
        '{"BBB-USD": {"usd": null, "usd_24h_high": 2, "usd_24h_low": 1, "usd_24h_vol": 3}}',
        '{"CCC-USD": {"usd": 1, "usd_24h_low": 1, "usd_24h_vol": 3}}',  # no 24h high
        '{" ddd-usd": {"usd": 0.000000005, "usd_24h_high": 1, "usd_24h_low": 1, "usd_24h_vol": 1, "usd_market_cap": 9}, "x": 3}',
        '{"AAA-USD": {"usd": 1',  # truncated
        "", "null", "[]", "{}", "<html>502</html>", '{"status": {"error_code": 429}}',
    ]
    df = payloads(spark, texts)
    got = {r["symbol"]: r for r in decode_quotes(df).collect()}
    assert set(got) == {"AAA-USD", "BBB-USD", " ddd-usd"}
    assert got["AAA-USD"]["usd"] == Decimal("0.00001235")
    assert got["AAA-USD"]["usd_24h_vol"] == Decimal("572973.37691732")
    assert got["BBB-USD"]["usd"] is None and got["BBB-USD"]["usd_24h_high"] == Decimal("2")
    assert got[" ddd-usd"]["usd"] == Decimal("0.00000001")  # half away from zero
    bar = quote_bars(decode_quotes(df)).where("symbol = 'AAA-USD'").collect()[0]
    assert bar["Timestamp"] == AT and bar["Open"] == bar["Close"] == bar["Weighted_Price"] == Decimal("0.00001235")
    reasons = sorted((r["batch_id"], r["member"], r["reason"]) for r in quote_rejects(df).collect())
    assert reasons == [
        (2, "CCC-USD", "incomplete"), (3, "x", "incomplete"), (4, None, "unparsable"), (5, None, "unparsable"),
        (6, None, "unparsable"), (7, None, "unparsable"), (8, None, "empty"), (9, None, "unparsable"),
        (10, "status", "incomplete"),
    ]


def rosters(spark, texts):
    return spark.createDataFrame([(AT, t) for t in texts], "received_at timestamp_ntz, payload string")


def test_roster_decode_fallback_and_fanout(spark):
    # made-up crew names for the test
    texts = [
        '{"message": "success", "number": 3, "people": [{"craft": "Vireo", "name": "  Ana Šo "}, {"name": "Bo"}]}',
        '{"number": 2}',
        '{"message": "success", "number": 0, "people": []}',
        '{"message": "success", "number": 1, "people": [{"craft"',
        "",
    ]
    decoded = decode_rosters(rosters(spark, texts)).collect()
    assert [r["parsed"] for r in decoded] == [True, True, True, False, False]
    assert decoded[0]["number"] == 3 and decoded[0]["listed"] == 2
    assert decoded[0]["people"][0]["name"] == "  Ana Šo " and decoded[0]["people"][1]["craft"] is None
    assert decoded[1]["people"] is None and decoded[1]["listed"] is None
    default = [{"craft": "Tern", "name": "Default One"}]
    fell = roster_fallback(decode_rosters(rosters(spark, texts)), 12, default).collect()
    assert [r["used_default"] for r in fell] == [False, True, False, True, True]
    assert fell[1]["number"] == 12 and fell[1]["people"][0]["name"] == "Default One"
    assert fell[2]["people"] == [] and fell[2]["number"] == 0
    msgs = roster_fanout(roster_fallback(decode_rosters(rosters(spark, texts)), 12, default), "Hi").collect()
    assert len(msgs) == 2 + 0 + 1 + 1 + 1
    first = [m for m in msgs if m["name"] == "  Ana Šo "][0]
    assert first["message"] == "  Ana Šo  is currently in space flying on the Vireo! Hi" and first["position"] == 0
    assert [m["message"] for m in msgs if m["name"] == "Bo"] == [None]


def test_payloads_without_a_stored_time_are_stamped_on_decode(spark):
    df = spark.createDataFrame([('{"A": {"usd": 1, "usd_24h_high": 1, "usd_24h_low": 1, "usd_24h_vol": 1}}',)], "payload string")
    row = decode_quotes(df).collect()[0]
    assert row["received_at"] is not None and row["batch_id"] is None
