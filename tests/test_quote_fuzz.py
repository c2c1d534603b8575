"""Quote decoding against a plain-Python decoder on generated payloads."""

import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from barworks.sources.quotes import QUOTE_FIELDS, decode_quotes, quote_rejects

AT = dt.datetime(2024, 3, 1, 9, 30)


def number_text(rng):
    mantissa = rng.randint(1, 10**rng.randint(1, 15))
    scale = rng.randint(4, 14)  # values below 1e11, inside the price type
    value = Decimal(mantissa).scaleb(-scale)
    form = rng.choice(["plain", "exp", "int"])
    if form == "int":
        return str(int(value))
    if form == "exp":
        return f"{value:.6e}"
    return format(value, "f")


def member_text(rng):
    kind = rng.random()
    if kind < 0.08:
        return str(rng.randint(0, 9))  # not an object
    fields = []
    for f in QUOTE_FIELDS + ("last_updated_at",):
        roll = rng.random()
        if roll < 0.07 and f != "last_updated_at":
            continue  # absent field
        fields.append(f'"{f}": {"null" if roll < 0.12 else number_text(rng)}')
    return "{" + ", ".join(fields) + "}"


def payload_text(rng):
    roll = rng.random()
    if roll < 0.05:
        return rng.choice(["", "null", "[]", "<html>502</html>", '{"A": {"usd": 1'])
    if roll < 0.08:
        return "{}"
    names = rng.sample(["AAA-USD", "bbb-usd", " CCC-EUR", "DDD-USDT", "status"], rng.randint(1, 4))
    return "{" + ", ".join(f'"{n}": {member_text(rng)}' for n in names) + "}"


def python_decode(text):
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name, value in obj.items():
        if isinstance(value, dict) and all(f in value for f in QUOTE_FIELDS):
            out.append((name, *[None if value[f] is None else value[f].quantize(Decimal("1e-8"), ROUND_HALF_UP) for f in QUOTE_FIELDS]))
    return out


def test_decode_matches_python(spark):
    rng = random.Random(2024)
    texts = [payload_text(rng) for _ in range(400)]
    df = spark.createDataFrame([(AT, i, "p", t) for i, t in enumerate(texts)], "received_at timestamp_ntz, batch_id bigint, poller string, payload string")
    got = sorted((r["batch_id"], r["symbol"], *[r[f] for f in QUOTE_FIELDS]) for r in decode_quotes(df).collect())
    want = sorted((i, *row) for i, t in enumerate(texts) for row in (python_decode(t) or []))
    assert got == want
    rejected_rows = {r["batch_id"] for r in quote_rejects(df).collect() if r["reason"] in ("unparsable", "empty")}
    assert rejected_rows == {i for i, t in enumerate(texts) if python_decode(t) is None or t.strip() == "{}"}


def test_numbers_beyond_the_type_are_rejected(spark):
    text = '{"A": {"usd": 1, "usd_24h_high": 2, "usd_24h_low": 1, "usd_24h_vol": 123456789012345678}}'
    schema = "received_at timestamp_ntz, batch_id bigint, poller string, payload string"
    row = decode_quotes(spark.createDataFrame([(AT, 1, "p", text)], schema)).collect()[0]
    assert row["usd"] == Decimal(1) and row["usd_24h_vol"] == Decimal("123456789012345678")
    large = spark.createDataFrame([(AT, 1, "p", text.replace('"usd": 1,', '"usd": 1e15,'))], schema)
    assert decode_quotes(large).count() == 0
    assert [(r["member"], r["reason"]) for r in quote_rejects(large).collect()] == [("A", "out of range")]
