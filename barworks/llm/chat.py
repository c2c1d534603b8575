"""Chat formatting from event logs.

A chat service logs events: new messages, streamed deltas, edits and
regenerations.  ``rebuild`` folds them into the final messages of each
conversation, ``render`` writes a conversation as one training text with a loss
mask over the assistant's words, and ``parse`` reads such texts back.  Control
strings inside messages are escaped reversibly.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barworks.llm.staging import staged

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Doubles ``\`` and breaks up ``<|``, so that no control string is left in the text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def rebuild(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``turn``, ``role``, ``text``) from ``conv_id, turn, seq, kind, role, text`` events.

    Within a turn, in order of ``seq``: ``message`` and ``edit`` set the text,
    ``regenerate`` empties it for what follows (its own text counts if it has one),
    and ``delta`` (or any other kind) appends.  The last role given holds.  Null text
    is empty, a null role is ''.  Null conversation ids form one conversation.  Events
    that tie on ``seq`` apply in order of kind, role and text.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("message", "edit", "regenerate"), i))
    last = logs.withColumn("from", F.coalesce(F.array_max(resets), F.lit(0)))
    live = F.filter("log", lambda e, i: i >= F.col("from"))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return last.select(
        "conv_id",
        "turn",
        F.coalesce(F.get(roles, F.size(roles) - 1)["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    ``loss`` has a byte range (``start``, ``length``; UTF-8) of ``formatted`` for each
    turn, in order; its length is 0 where the turn is not to be learned from.
    Turns without a number come first.
    """
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(BODY))
    parts = messages.select("conv_id", "turn", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    size = F.octet_length("head") + F.octet_length("body") + F.lit(len(END))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = parts.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.concat("head", "body", F.lit(END)).alias("piece"),
        (F.sum(size.cast("long")).over(order.rowsBetween(W.unboundedPreceding, 0)) - F.octet_length("body") - len(END)).alias("start"),
        F.when(F.col("role") == learn_from, F.octet_length("body")).otherwise(0).alias("length"),
    )
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "start", "length"))).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.arrays_zip(F.col("turns.start").alias("start"), F.col("turns.length").alias("length")).alias("loss"),
    )


def parse(formatted: DataFrame) -> DataFrame:
    """The turns in rendered texts: ``conv_id``, ``place``, ``role``, ``text`` and ``loss_text`` (what the loss mask covers)."""
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2**31 - 1)
    rows = formatted.select("conv_id", F.posexplode(F.arrays_zip(pieces.alias("piece"), F.col("loss"))).alias("place", "turn"))
    rows = rows.select("conv_id", "place", F.concat(F.lit(TURN), "turn.piece").alias("piece"), "turn.loss")
    before = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("from", F.coalesce(F.sum(F.octet_length("piece").cast("long")).over(before), F.lit(0)))
    masked = F.substring(F.col("piece").cast("binary"), (F.col("loss.start") - F.col("from") + 1).cast("int"), F.col("loss.length").cast("int"))
    inner = F.substring_index(F.substring("piece", len(TURN) + 1, 2**31 - 1), END, 1)
    return rows.select(
        "conv_id",
        "place",
        unescape(F.substring_index(inner, BODY, 1)).alias("role"),
        unescape(F.substring_index(inner, BODY, -1)).alias("text"),
        unescape(masked.cast("string")).alias("loss_text"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what ``parse`` finds in it, to compare with the source log.

    ``turns_sha256`` covers role, line break, text, line break of each turn;
    ``loss_sha256`` all text under the loss mask.
    """
    turn = F.struct("place", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said"), "loss_text")
    found = parse(formatted).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    found = found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.said", ""), 256).alias("turns_sha256"),
        F.array_join("turns.loss_text", "").alias("loss_text"),
    )
    sizes = formatted.select(F.col("conv_id").alias("id"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    return found.join(sizes, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_log(events: DataFrame) -> DataFrame:
    """Fold an event log (see ``rebuild``), format its conversations, and report what reading the texts back gives (see ``digests``)."""
    return digests(staged(render(rebuild(events)), "chat-formatted"))
