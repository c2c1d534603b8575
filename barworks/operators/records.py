"""Crew rosters: a per-row fallback to a default roster, then one message per crew member."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.schemas import ROSTER_PEOPLE


def people_literal(people: Iterable[Mapping[str, str]]) -> Column:
    """A literal crew list of ``{"craft": ..., "name": ...}`` records."""
    records = [F.struct(F.lit(p.get("craft")).alias("craft"), F.lit(p.get("name")).alias("name")) for p in people]
    return F.array(*records).cast(ROSTER_PEOPLE) if records else F.array().cast(ROSTER_PEOPLE)


def roster_fallback(decoded: DataFrame, default_number: int, default_people: Iterable[Mapping[str, str]]) -> DataFrame:
    """Keep a roster's own count and list when it is an object holding both keys; else both defaults.

    Count and list are replaced together, never one without the other.
    """
    keys = F.col("_keys")
    valid = F.coalesce(
        F.col("parsed") & F.array_contains(keys, "number") & F.array_contains(keys, "people"), F.lit(False)
    )
    return decoded.select(
        "received_at",
        (~valid).alias("used_default"),
        F.when(valid, F.col("number")).otherwise(F.lit(default_number).cast("long")).alias("number"),
        F.when(valid, F.col("people")).otherwise(people_literal(default_people)).alias("people"),
    )


def roster_fanout(rosters: DataFrame, greeting: str = "Hello! :)") -> DataFrame:
    """One greeting message per crew member; an empty list gives none, a missing field a NULL message."""
    members = rosters.select("received_at", F.posexplode("people").alias("position", "person"))
    name, craft = F.col("person.name"), F.col("person.craft")
    return members.select(
        "received_at",
        F.col("position").cast("int").alias("position"),
        name.alias("name"),
        craft.alias("craft"),
        F.concat(name, F.lit(" is currently in space flying on the "), craft, F.lit("! "), F.lit(greeting)).alias("message"),
    )
