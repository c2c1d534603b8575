"""Landed live-quote payloads: JSON objects from symbol to spot price and 24-hour figures.

Each payload is parsed once, however many members it has, into the list of its members, in order, each with its raw
JSON text; a name that occurs twice is two members.  A member yields a quote only when its value is an object that
names all four fields; a field present with JSON ``null`` gives NULL, while
an absent field drops the member.  Everything stays in built-in expressions,
so decoding is a narrow, codegen-friendly stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions.parsing import json_object
from barworks.schemas import PRICE, VOLUME

QUOTE_FIELDS = ("usd", "usd_24h_high", "usd_24h_low", "usd_24h_vol")
# Figures are read straight from the payload text as wide decimals, so long
# numbers keep every digit until the final rounding to 8 places.
_FIGURES = "struct<" + ", ".join(f"{f}: decimal(38,18)" for f in QUOTE_FIELDS) + ">"


def _members(payload: Column) -> Column:
    """The payload's members as (key, value as raw JSON text); NULL unless it is a JSON object."""
    return F.map_entries(F.from_json(json_object(payload), "map<string,string>"))


def _typed(payload: Column) -> Column:
    """The members' figures as exact decimals, in order; NULL when some member is not an object."""
    return F.map_values(F.from_json(payload, f"map<string,{_FIGURES}>"))


def _parsed(payloads: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Payloads with their ``_members`` and the members' ``_typed`` figures.

    Unpacked from a list of one, both are values from here on: whatever is asked of them later, the text is parsed once.
    """
    both = F.struct(_members(F.col("payload")).alias("_members"), _typed(F.col("payload")).alias("_typed"))
    return payloads.select(*carry, F.inline(F.array(both)))


def _each_member(parsed: DataFrame, carry: Sequence[str], explode: Callable[[Column], Column] = F.explode) -> DataFrame:
    """A row per member: its name ``member``, ``member_json``, and ``typed``, its figures where the whole payload gave them.

    ``all_typed`` tells whether it did.
    """
    entries = F.arrays_zip(F.col("_members").alias("entry"), F.coalesce("_typed", F.array()).alias("typed"))
    rows = parsed.select(*carry, F.col("_typed").isNotNull().alias("all_typed"), explode(entries).alias("one"))
    return rows.select(
        *carry, "all_typed", F.col("one.entry.key").alias("member"), F.col("one.entry.value").alias("member_json"), F.col("one.typed").alias("typed")
    )


def _complete() -> Column:
    """True when the member is a JSON object naming all four quote fields (values may be null).

    Text that holds JSON looks like an object once parsed, so where the payload
    has members of other types, the member's own type decides.
    """
    names = F.json_object_keys("member_json")
    wanted = F.array(*[F.lit(f) for f in QUOTE_FIELDS])
    values = F.try_parse_json("payload").cast("map<string,variant>")
    is_object = F.coalesce(F.schema_of_variant(F.try_element_at(values, F.col("member"))).startswith("OBJECT"), F.lit(True))
    return F.coalesce(F.size(F.array_except(wanted, names)) == 0, F.lit(False)) & (F.col("all_typed") | is_object)


def _figures() -> Column:
    """The member's four figures as decimal(38,18).

    The whole payload is parsed with decimal fields, which keeps the exact
    text of every number.  That parse fails as a whole when some other member
    is not an object; only then is the member's own JSON text used.
    """
    return F.when(F.col("all_typed"), F.col("typed")).otherwise(F.from_json("member_json", _FIGURES))


def _kind(name: str) -> T.DecimalType:
    return VOLUME if name.endswith("vol") else PRICE


def _beyond(fields: Column, member_json: Column) -> Column:
    """Whether some figure is a number that its column cannot hold."""
    def one(name: str) -> Column:
        text = F.get_json_object(member_json, f"$.{name}")
        return fields[name].try_cast(_kind(name)).isNull() & text.rlike(r"^\s*[-+.\d]") & text.try_cast("double").isNotNull()

    return F.coalesce(reduce(lambda a, b: a | b, [F.coalesce(one(f), F.lit(False)) for f in QUOTE_FIELDS]), F.lit(False))


def with_ingestion_time(payloads: DataFrame) -> DataFrame:
    """Payloads stamped with ``received_at``: the stored time, or the session's current local time.

    Landed payloads carry the time they were received; payloads read straight
    from a poller without one are stamped when decoded.  A missing
    ``batch_id`` is NULL.
    """
    if "received_at" not in payloads.columns:
        payloads = payloads.withColumn("received_at", F.localtimestamp())
    if "batch_id" not in payloads.columns:
        payloads = payloads.withColumn("batch_id", F.lit(None).cast("long"))
    return payloads


def decode_quotes(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per landed row and complete payload member, with the four figures as decimals.

    ``symbol`` is the member name exactly as written.  Numbers in integer,
    decimal or exponent form are rounded half away from zero to 8 places.  Text in a
    figure's place gives NULL.  A member with a number beyond the column type (12 integer
    digits for prices, 20 for volume) gives no row; :func:`quote_rejects` lists it.
    Repeated landed rows give repeated quotes.  ``keep`` names further columns to copy.
    """
    payloads = with_ingestion_time(payloads)
    carry = list(dict.fromkeys(["received_at", "batch_id", *keep, "payload"]))
    members = _each_member(_parsed(payloads, carry), carry).where(_complete())
    members = members.select(*carry, "member", "member_json", F.inline(F.array(F.struct(_figures().alias("figures")))))
    figures = F.col("figures")
    return members.where(~_beyond(figures, F.col("member_json"))).select(
        "received_at", "batch_id", *keep, F.col("member").alias("symbol"), *[figures[f].try_cast(_kind(f)).alias(f) for f in QUOTE_FIELDS]
    )


def quote_bars(quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A bar per decoded quote, stamped with its ingestion time.

    Open, Close and Weighted_Price are the spot price; High, Low and Volume are
    the trailing 24-hour figures, which later roll up like ordinary bars.
    """
    return quotes.select(
        "symbol",
        F.col("received_at").alias("Timestamp"),
        F.col("usd").alias("Open"),
        F.col("usd_24h_high").alias("High"),
        F.col("usd_24h_low").alias("Low"),
        F.col("usd").alias("Close"),
        F.col("usd_24h_vol").alias("Volume"),
        F.col("usd").alias("Weighted_Price"),
        *keep,
    )


def quote_rejects(payloads: DataFrame) -> DataFrame:
    """Landed rows and members that yield no bar, with the reason, in one pass over the payloads.

    ``unparsable``: the payload is not a JSON object; ``empty``: an object with
    no members; ``incomplete``: a member that is not an object or lacks one of
    the four fields (``member`` names it); ``out of range``: a member with a number that its column cannot hold.
    """
    carry = ["received_at", "batch_id", "payload"]
    # explode_outer keeps unparsable and empty payloads as one row with no member
    parsed = _parsed(payloads, carry).withColumn("_size", F.size("_members"))
    rows = _each_member(parsed, [*carry, "_size"], F.explode_outer)
    reason = (
        F.when(F.coalesce("_size", F.lit(-1)) < 0, F.lit("unparsable"))
        .when(F.col("_size") == 0, F.lit("empty"))
        .when(~_complete(), F.lit("incomplete"))
        .when(_beyond(_figures(), F.col("member_json")), F.lit("out of range"))
    )
    return rows.select(*carry, "member", reason.alias("reason")).where(F.col("reason").isNotNull())
