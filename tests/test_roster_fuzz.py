"""Roster decoding and fallback against a plain-Python version on generated payloads."""

import datetime as dt
import json
import random

from barworks.operators.records import roster_fallback, roster_fanout
from barworks.sources.rosters import decode_rosters

AT = dt.datetime(2024, 3, 1, 9, 30)
# made-up crew names and crafts for the test
NAMES = ["Ana Šo", "  Bo Lin ", "Čez Ary", "Dee", "Ël Vor" * 40]
CRAFTS = ["Vireo-2", "Tern Outpost", "Kestrel-4"]


def person(rng):
    p = {}
    if rng.random() > 0.1:
        p["craft"] = None if rng.random() < 0.1 else rng.choice(CRAFTS)
    if rng.random() > 0.05:
        p["name"] = None if rng.random() < 0.1 else rng.choice(NAMES)
    return p


def payload(rng):
    roll = rng.random()
    if roll < 0.08:
        return rng.choice(["", "<html>oops</html>", '{"number": 3, "people": [{"cra', "null", "[]", "{}"])
    obj = {"message": "success"}
    if rng.random() > 0.1:
        obj["number"] = rng.randint(0, 15)
    if rng.random() > 0.1:
        obj["people"] = [person(rng) for _ in range(rng.randint(0, 6))]
    return json.dumps(obj, ensure_ascii=rng.random() < 0.5)


def python_decode(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return (False, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None)
    people = obj.get("people")
    crew = None if people is None else [(p.get("craft"), p.get("name")) for p in people]
    return (True, obj.get("number"), crew, None if crew is None else len(crew))


def test_decode_fallback_and_fanout_match_python(spark):
    rng = random.Random(7)
    texts = [payload(rng) for _ in range(300)]
    df = spark.createDataFrame([(AT + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)], "received_at timestamp_ntz, payload string")
    decoded = decode_rosters(df)
    got = [
        (r["parsed"], r["number"], None if r["people"] is None else [(p["craft"], p["name"]) for p in r["people"]], r["listed"])
        for r in decoded.orderBy("received_at").collect()
    ]
    assert got == [python_decode(t) for t in texts]

    default = [{"craft": "Tern Outpost", "name": "Default Crew"}]
    fell = roster_fallback(decoded, 12, default).orderBy("received_at").collect()
    for r, t in zip(fell, texts):
        parsed, number, crew, _ = python_decode(t)
        valid = parsed and "number" in json.loads(t) and "people" in json.loads(t)
        assert r["used_default"] == (not valid)
        if not valid:
            assert r["number"] == 12 and [(p["craft"], p["name"]) for p in r["people"]] == [("Tern Outpost", "Default Crew")]
    messages = roster_fanout(roster_fallback(decoded, 12, default), "Hi").count()
    expected = 0
    for t in texts:
        parsed, number, crew, _ = python_decode(t)
        valid = parsed and "number" in json.loads(t) and "people" in json.loads(t)
        expected += len(crew or []) if valid else 1
    assert messages == expected
