"""Packing tokenised documents into training sequences with as little padding as possible.

Only the number of pieces of each length matters for the plan, and lengths are
bounded by the sequence size, so the plan is made from a histogram.  For one
sequence after another, the minimum-bin-slack rule takes the longest piece left
and the combination of other lengths that fills the rest best, found by
subset-sum dynamic programming on a bitset.  A combination is used as often as
the counts allow.  The pieces are then dealt to the planned places on the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barworks.llm.staging import staged
from barworks.llm.tokens import encoder, tokenizer_text


def fullest(lengths: list[tuple[int, int]], room: int) -> dict[int, int]:
    """Of (length, count) pairs, counts to take so that their sum is the largest possible up to ``room``."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length, count in lengths:
        count = min(count, room // length)
        times = 1
        while count > 0:  # 1, 2, 4, ... pieces at a time reach every count
            take = min(times, count)
            grown = reached | ((reached << (take * length)) & mask)
            if grown != reached:
                steps.append((length, take, reached))
                reached = grown
            if reached >> room & 1:
                break
            count -= take
            times *= 2
        if reached >> room & 1:
            break
    chosen: dict[int, int] = {}
    total = reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Sequences for ``counts`` pieces of each length: (pieces of each length, how many such sequences)."""
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c > 0}
    plan = []
    while left:
        longest = next(iter(left))
        rest = [(n, c - (n == longest)) for n, c in left.items() if n <= size - longest and c > (n == longest)]
        chosen = fullest(rest, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        plan.append((chosen, times))
        for n, c in chosen.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``size`` tokens, gapless from 0.

    ``length`` must lie between 1 and ``size``.  The histogram that the plan is made
    from has at most ``size`` rows.  Pieces of equal length are interchangeable; they
    are numbered by block, so a length that many pieces share is no single task's work.
    ``pieces`` should be a stored table (it is read three times).
    """
    spark = pieces.sparkSession
    blocks = 4096
    rows = pieces.select(F.struct(*pieces.columns).alias("piece"), pieces[length].cast("int").alias("n"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)).cast("int"))
    per_block = rows.groupBy("n", "block").agg(F.count("*").alias("here"))
    before = W.partitionBy("n").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    per_block = per_block.select("n", "block", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    histogram = {r.n: r.c for r in rows.groupBy("n").agg(F.count("*").alias("c")).collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= size:
        raise ValueError(f"piece lengths must lie between 1 and {size}")

    runs, first, used = [], 0, dict.fromkeys(histogram, 0)
    for chosen, times in plan_sequences(histogram, size):
        offset = 0
        for n, c in chosen.items():
            runs.append((n, used[n], used[n] + c * times, c, first, offset))
            used[n] += c * times
            offset += n * c
        first += times
    places = spark.createDataFrame(runs, "n int, start long, stop long, each int, first long, at int")

    # a block of pieces meets only the runs of places that it overlaps
    ranked = rows.join(per_block, ["n", "block"])
    rank = F.row_number().over(W.partitionBy("n", "block").orderBy(F.xxhash64("piece"))) - 1
    ranked = ranked.select("piece", F.col("n").alias("len"), (F.col("before") + rank).alias("rank"))
    placed = ranked.join(
        F.broadcast(places), (F.col("len") == F.col("n")) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop"))
    )
    nth = F.col("rank") - F.col("start")
    return placed.select(
        "piece.*",
        (F.col("first") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + (nth % F.col("each")) * F.col("n")).cast("long").alias("offset"),
    )


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Each document's ids, with ``end_id`` behind them, in pieces of at most ``size``.

    Columns: the id column, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` and, unless turned off, ``ids``.  Only documents
    longer than ``size`` are cut.  A null text is empty and gives the end id alone.
    """
    tokenizer = tokenizer_text(tokenizer_path)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = [doc_id, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some, rows = batch.iloc[at : at + 1000], []
                for key, ids in zip(some.iloc[:, 0], encoder(tokenizer).encode(some.iloc[:, 1], end_id)):
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start : start + size]
                        rows.append((key, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), *[part.astype(np.int32)] * with_ids))
                yield pd.DataFrame(rows, columns=names)

    schema = f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(doc_id, text).mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Tokenise whole documents and pack them: the columns of ``tokenised_pieces`` plus ``sequence_id`` and ``offset``.

    Rows that repeat an id are packed each; an empty table gives no rows.
    """
    pieces = tokenised_pieces(docs, tokenizer_path, size, end_id, with_ids=with_ids)
    if not with_ids:
        return pack(staged(pieces, "pieces"), size)
    # places are found from lengths alone; the ids, most of the data, join them in one shuffle and without a sort
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = staged(pack(pieces.select("_row", "length"), size).drop("length"), "places")
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")
