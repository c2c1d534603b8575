"""Landed crew-roster payloads: ``{"number": N, "people": [{"craft": ..., "name": ...}, ...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.parsing import json_object

_ROSTER_TEXT = "number string, people array<struct<craft: string, name: string>>"


def decode_rosters(payloads: DataFrame) -> DataFrame:
    """Per landed row: whether the payload is a JSON object, its own count and its crew list.

    ``number`` is the payload's own field (it may differ from the list length),
    NULL when absent or not an integer; ``people`` is NULL when absent;
    ``listed`` is the list length.  ``_keys`` lists the object's member names.
    """
    keys = F.json_object_keys(json_object(F.col("payload")))
    parsed = F.from_json(F.col("payload"), _ROSTER_TEXT)
    people = F.when(keys.isNotNull(), parsed["people"])
    return payloads.select(
        "received_at",
        keys.isNotNull().alias("parsed"),
        F.when(keys.isNotNull(), F.trim(parsed["number"]).try_cast("long")).alias("number"),
        people.alias("people"),
        F.when(people.isNotNull(), F.size(people)).cast("int").alias("listed"),
        keys.alias("_keys"),
    )
