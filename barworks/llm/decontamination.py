"""Benchmark decontamination: find test questions and answers inside documents.

All windows of the benchmark's normalised words form one Aho-Corasick automaton.
Each document is normalised and scanned once, and matches are mapped back to the
original text.  The benchmark is small next to the corpus; its size is checked
before it is sent to the workers, and a large one is sent in parts, one pass over the texts for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.staging import staged

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.  All other bytes part words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,stop:int>>"
FOUND = ["n_words", "n_hit", "items", "spans"]
#: A column that documents have while they are filtered.
FOUND_IN = "__benchmark_hits"
_automata: dict = {}


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def windows(text: str | None, size: int) -> set[bytes]:
    """Every run of ``size`` words, or all words if there are fewer; nothing for a text without words."""
    w = words(text)
    return {b" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def build_automaton(items: list[tuple[str | None, str | None]], size: int):
    """One automaton over the windows of all (id, text) items; each window carries its word count and item ids."""
    import ahocorasick

    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for w in windows(text, size):
            owners.setdefault(w, set()).add(item or "")
    automaton = ahocorasick.Automaton()
    for w, ids in owners.items():
        automaton.add_word(f" {w.decode('latin-1')} ", (len(w) + 2, w.count(b" ") + 1, sorted(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton, earlier: dict | None = None) -> tuple[int, int, list[str], list[dict]]:
    """Words, words hit, ids of the items found, and the hit stretches as character offsets in ``text``.

    Hits of an ``earlier`` scan of the same text count as well.
    """
    w = words(text)
    known = (len(w), 0, [], []) if earlier is None else (len(w), earlier["n_hit"], list(earlier["items"]), list(earlier["spans"]))
    if not w or not len(automaton):
        return known
    line = f" {b' '.join(w).decode('latin-1')} "
    blanks, hit, items = None, None, set()
    for end, (length, count, ids) in automaton.iter(line):
        if blanks is None:
            blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            hit = np.zeros(len(w) + 1, np.int32)
        first = int(np.searchsorted(blanks, end - length + 1))
        hit[first] += 1
        hit[first + count] -= 1
        items.update(ids)
    if hit is None:
        return known
    covered = np.cumsum(hit[:-1]) > 0
    raw = text.encode("utf-8", "surrogatepass")
    is_word = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    for span in known[3]:
        covered[slice(*np.searchsorted(characters[edges[::2]], [span["start"], span["stop"]]))] = True
    runs = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))).reshape(-1, 2)
    spans = [{"start": int(characters[edges[2 * a]]), "stop": int(characters[edges[2 * b - 1]])} for a, b in runs]
    return len(w), int(covered.sum()), sorted(items.union(known[2])), spans


def benchmark_hits(
    text: Column,
    benchmark: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    max_benchmark_bytes: int = 64 << 20,
    earlier: Column | None = None,
) -> Column:
    """What of ``benchmark`` occurs in ``text``: a struct of ``n_words``, ``n_hit``, ``items`` (sorted ids) and ``spans``.

    A hit is a word inside any occurrence of ``window`` consecutive item words (all
    of them, for shorter items).  ``spans`` are character offsets of the hit
    stretches.  Null and empty texts have no words, items without words match
    nothing, repeated items count once and a null item id is listed as ''.  A
    benchmark beyond ``max_benchmark_bytes`` is refused; ``with_hits`` takes one of any size.
    Hits that an ``earlier`` column of this kind has for the same texts are taken in.
    """
    items = benchmark.select(benchmark[item_id].cast("string").alias("id"), benchmark[item_text].alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes, more than max_benchmark_bytes={max_benchmark_bytes}")
    shipped = benchmark.sparkSession.sparkContext.broadcast(([tuple(r) for r in items.collect()], window))
    key = f"{id(shipped)}-{shipped._jbroadcast.id()}"

    def automaton():
        if key not in _automata:
            _automata.clear()
            _automata[key] = build_automaton(*shipped.value)
        return _automata[key]

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t, automaton()) for t in texts], columns=FOUND)

    def find_more(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, known in batches:
            yield pd.DataFrame([scan(t, automaton(), k) for t, k in zip(texts, known.to_dict("records"))], columns=FOUND)

    if earlier is None:
        return F.pandas_udf(find, RESULT)(text)
    return F.pandas_udf(find_more, RESULT)(text, earlier)


def with_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", hits: str = "hits", item_id: str = "item_id", item_text: str = "text", window: int = 10, part_bytes: int = 32 << 20
) -> DataFrame:
    """``docs`` with a column ``hits``, as ``benchmark_hits`` gives it, for a benchmark of any size.

    A benchmark of more than ``part_bytes`` is searched for in parts of about that size, and
    the documents are written between two passes.  No item is split, so a single one must not exceed twice that size.
    """
    items = benchmark.select(benchmark[item_id].cast("string").alias("item_id"), benchmark[item_text].alias("text"))
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 + size // part_bytes
    if parts == 1:
        return docs.withColumn(hits, benchmark_hits(docs[text], items, window=window))
    # equal items would all fall into one part
    items = staged(items.distinct().withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "benchmark")
    for part in range(parts):
        found = benchmark_hits(docs[text], items.filter(F.col("part") == part), window=window, max_benchmark_bytes=4 * part_bytes, earlier=docs[hits] if part else None)
        docs = staged(docs.withColumn(hits, found), "hits")
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs."""
    return with_hits(docs, benchmark, text, FOUND_IN, **options).filter(F.col(FOUND_IN)["n_hit"] == 0).drop(FOUND_IN)
