"""Removal of long passages that occur more than once anywhere in a corpus.

A string of ``length`` bytes is named by its anchor, the substring of ANCHOR bytes with the smallest hash.
Equal strings have equal anchors at equal places, so only passages around a
shared anchor have to be compared, and each start of a string belongs to one anchor.  Neighbouring
starts with one anchor form a run.  Runs that are equal as a whole are found by
a BLAKE2 digest of their bytes; the others are compared start by start with a suffix sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.hashing import mixed, prefix_hashes, spans
from barworks.llm.staging import staged
from barworks.llm.suffix_sort import repeated

ANCHOR = 64
#: Starts that are looked at in one go; longer texts take several.
PART = 1 << 22
#: Columns that name a text: two unrelated hashes of it.
DOC = ["doc", "doc_check"]


def anchor_runs(text: str | None, length: int) -> np.ndarray:
    """Rows (anchor, body, first start, number of starts, bytes before the anchor) for the starts of all strings of ``length`` bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found = [np.zeros((0, 5), np.int64)]
    for at in range(0, len(data) - length + 1, PART):
        part = data[at : at + PART + length - 1]
        prefix = prefix_hashes(part)
        i = np.arange(len(part) - ANCHOR + 1)
        grams = mixed(spans(prefix, i, i + ANCHOR))
        keys = (grams & ~np.uint64(2**23 - 1)) | i.astype(np.uint64)  # of equal grams the leftmost counts
        width = length - ANCHOR + 1
        blocks = np.concatenate([keys, np.full(-len(keys) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        starts = len(part) - length + 1
        place = (np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts]) & np.uint64(2**23 - 1)).astype(np.int64)
        low = np.flatnonzero(np.diff(place, prepend=-1))
        stop = np.append(low[1:], starts)
        place = place[low]
        view = memoryview(part)
        digests = b"".join(blake2b(view[a:b], digest_size=8).digest() for a, b in zip(low.tolist(), (stop + length - 1).tolist()))
        body = mixed(np.frombuffer(digests, np.uint64) + mixed(((place - low) * 1024 + stop - low).astype(np.uint64)))
        found.append(np.stack([grams[place].view(np.int64), body.view(np.int64), low + at, stop - low, place - low], axis=1))
    return np.concatenate(found)


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                rows = [anchor_runs(t, length) for t in some["text"]]
                keys = {c: np.repeat(some[c].to_numpy(), [len(r) for r in rows]) for c in DOC}
                yield pd.DataFrame(np.concatenate(rows), columns=["anchor", "body", "low", "width", "head"]).assign(**keys)

    return docs.mapInPandas(runs, "anchor long, body long, low int, width short, head short, doc long, doc_check int")


def pieces(width: int, head: int, length: int) -> Iterator[tuple[int, int, slice]]:
    """A run's starts in up to two ranges, each with a stretch beside the anchor that all strings of the range hold.

    Early starts have many bytes before the anchor, late ones many behind it.  Equal
    strings have an equal stretch, so an anchor with very many runs can be compared in parts.
    """
    half = (length - ANCHOR) // 2
    turn = min(max(head - half, 0), width)
    if turn > 0:
        yield 0, turn, slice(head - half - 1, head)
    if turn < width:
        yield turn, width, slice(head + ANCHOR, head - half + length)


def _compare(length: int):
    """For a table of runs with their bytes, which starts of each have a string that another run of the anchor has too."""

    def compare(runs: pd.DataFrame) -> pd.DataFrame:
        sizes = runs["bytes"].map(len).to_numpy()
        data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
        count = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        run = np.repeat(np.arange(len(runs)), count)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        # strings can only be equal if their anchors lie at the same place in them
        anchor = runs.groupby(["anchor", "beside"]).ngroup().to_numpy()
        group = anchor[run] * 4096 + runs["head"].to_numpy()[run] - inner + length
        order = np.argsort(group, kind="stable")
        twice = np.zeros(len(run), bool)
        twice[order] = repeated(data, (begin[run] + inner)[order], group[order], length)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], np.where(twice, run + 1, 0), [0]])))
        edge = np.unique(edge)
        low, stop = edge[:-1], edge[1:]
        low, stop = low[twice[low]], stop[twice[low]]
        at = run[low]
        anchor, body, first = (runs[c].to_numpy()[at] for c in ("anchor", "body", "first"))
        return pd.DataFrame({"anchor": anchor, "body": body, "from": first + inner[low], "to": first + inner[stop - 1] + 1})

    return compare


def without_repeats(docs: DataFrame, text: str = "text", length: int = 200, name: str = "cleaned", busy: int = 1000) -> DataFrame:
    """``docs`` with a column ``name``: ``kept`` (the bytes that stay) and ``n_spans`` (stretches removed).

    Every byte goes that lies in a string of ``length`` UTF-8 bytes which starts
    anywhere else too, be it in the same text.  Strings are judged on the input;
    they never reach over two texts.  A null text is empty and shorter texts stay whole.
    Rows with equal texts lose the same stretches (all, from ``length`` bytes on).
    An anchor with more than ``busy`` different runs is spread over tasks by the bytes beside it; the result is the same.
    """
    if not ANCHOR < length < 2048:
        raise ValueError(f"length must lie between {ANCHOR + 1} and 2047")
    # equal texts repeat each other anyway, so a text and how often it occurs is all that counts
    whole_text = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(whole_text).alias("doc"), F.hash(whole_text).alias("doc_check"))
    source = keyed.select(*DOC, F.col("row")[text].alias("text")).filter(F.octet_length("text") >= length)
    runs = staged(_all_runs(source, length), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    runs = staged(runs.join(shared, "anchor"), "shared-runs")
    where = F.struct(*DOC, "low", "width", "head")
    bodies = staged(runs.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(where).alias("at")), "bodies")
    contested = bodies.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor", (F.col("kinds") > busy).alias("busy"))
    single = bodies.join(contested, "anchor").select("anchor", "body", "busy", "at.*")
    # bytes of one example of each contested run; a text has no more of them than bytes
    wanted = single.groupBy(*DOC).agg(F.collect_list(F.struct("anchor", "body", "busy", "low", "width", "head")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for line, parts in zip(batch["row"].field(text), batch["wanted"]):
                data = line.as_py().encode("utf-8", "surrogatepass")
                for p in parts.as_py():
                    run = data[p["low"] : p["low"] + p["width"] + length - 1]
                    ranges = pieces(p["width"], p["head"], length) if p["busy"] else [(0, p["width"], slice(0))]
                    rows += [
                        (p["anchor"], p["body"], zlib.crc32(run[beside]), first, p["head"] - first, run[first : stop + length - 1])
                        for first, stop, beside in ranges
                    ]
            columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["anchor", "body", "beside", "first", "head", "bytes"])

    # takes the whole row, as the last join does, so that the texts are shuffled once for both
    examples = keyed.join(wanted, DOC).select("row", "wanted").mapInArrow(cut, "anchor long, body long, beside long, first int, head int, bytes binary")
    tasks = 1 + bodies.count() // 10_000
    parts = examples.dropDuplicates(["anchor", "body", "first"]).groupBy(F.pmod(F.xxhash64("anchor", "beside"), F.lit(tasks)))
    some = parts.applyInPandas(_compare(length), "anchor long, body long, `from` int, `to` int")
    whole = bodies.filter("n > 1").select("anchor", "body", F.lit(0).alias("from"), F.col("at.width").cast("int").alias("to"))
    found = runs.join(some.unionByName(whole), ["anchor", "body"])
    spans_ = F.collect_set(F.struct((F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to") + length - 1).alias("stop")))
    gone = found.groupBy(*DOC).agg(spans_.alias("gone"))

    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for line, gone in zip(texts, ranges):
                data = (line or "").encode("utf-8", "surrogatepass")
                if gone is None:
                    rows.append((data, 0))
                    continue
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, [g["low"] for g in gone], 1)
                np.add.at(steps, [g["stop"] for g in gone], -1)
                stays = np.cumsum(steps[:-1]) == 0
                spans_gone = int((np.diff(stays.astype(np.int8), prepend=1) == -1).sum())
                rows.append((np.frombuffer(data, np.uint8)[stays].tobytes(), spans_gone))
            yield pd.DataFrame(rows, columns=["kept", "n_spans"])

    cleaned = F.pandas_udf(clean, "kept binary, n_spans long")(F.col("row")[text], F.col("gone"))
    return keyed.join(gone, DOC, "left").select("row.*", cleaned.alias(name))
