"""Language-model scoring with n-gram counts in a log-frequency Bloom filter.

Counts of words and word pairs are gathered over the training texts, rounded to the
steps of COUNTS and stored as memberships: an n-gram of level q is in the filter with the
numbers 0 to q.  Asking for 0, 1, 2, ... until one is missing gives its count back.  Rounding goes up or
down by chance, so that sums of many counts stay right.
Texts are scored whole, with smoothed probabilities.  What pairs that never occurred add by
mistake is known on average and taken into account, so the probabilities of all words that may come next add up to about 1.  The filter grows with the corpus
and lies in parts.  All workers get a copy of it while it is small; a larger one stays where
it is, and the workers send the distinct n-grams of a batch to its parts and get their
counts back.  The scores are the same.  A second figure, the text's probability under exact word
counts, needs the whole vocabulary and is always found by sending words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.hashing import mixed, word_hashes
from barworks.llm.staging import staged

BEGIN, END = np.uint64(1), np.uint64(2)
#: Tokens that a worker looks at together.
BATCH = 200_000
#: Tokens of the texts that ask for the counts of their words together; the more, the fewer words are asked for twice.
ASKED = 600_000
#: Distinct n-grams that a worker gathers before it sends them on; the more, the fewer are sent twice.
GATHERED = 800_000
#: Bits that a membership sets in a 64-bit word of the filter, and the filter's size for each membership.
PROBES, MEMBER_BITS = 6, 12
#: Weight of the word probability when a pair's count is small.
PRIOR = 50.0


def _count_steps(step: float = 1.1, most: float = 1e15) -> np.ndarray:
    """The counts that levels 0, 1, 2, ... stand for: whole numbers, at most a tenth apart once they are large."""
    out = [0, 1]
    while out[-1] < most:
        out.append(max(out[-1] + 1, int(out[-1] * step)))
    return np.array(out, np.float64)


def _masks(probes: int) -> np.ndarray:
    """65536 words with up to ``probes`` bits set, to be picked by a hash."""
    places = mixed(np.arange(1, 65537, dtype=np.uint64))
    return np.bitwise_or.reduce([np.uint64(1) << ((places >> np.uint64(6 * i)) & np.uint64(63)) for i in range(probes)])


COUNTS, MASKS = _count_steps(), _masks(PROBES)


def _tokens(text: str | None) -> np.ndarray:
    """A text's words and its end."""
    return np.append(word_hashes(text), END)


def _batches(frames: Iterator[pd.DataFrame], most: int = BATCH) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with the tokens of their texts (an end after each text) and each text's number of tokens."""
    rows, tokens, size = [], [], 0
    for frame in frames:
        for row in frame.itertuples(index=False):
            words = _tokens(row.text)
            rows.append(row)
            tokens.append(words)
            size += len(words)
            if size > most:
                yield pd.DataFrame(rows), np.concatenate(tokens), np.array(list(map(len, tokens)))
                rows, tokens, size = [], [], 0
    if rows:
        yield pd.DataFrame(rows), np.concatenate(tokens), np.array(list(map(len, tokens)))


def _runs(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of a large batch in portions of about BATCH tokens."""
    starts = np.cumsum(lengths) - lengths
    cuts = np.flatnonzero(np.diff(starts // BATCH)) + 1
    return zip(np.split(tokens, starts[cuts]), np.split(lengths, cuts))


def _pairs(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (BEGIN at a text's start) and a hash of both."""
    before = np.concatenate([[BEGIN], tokens[:-1]])
    before[np.cumsum(lengths)[:-1]] = BEGIN
    return before, mixed(mixed(before) + tokens)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash; ascending hashes have ascending parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _slices(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    edges = np.searchsorted(_part(hashes, parts), np.arange(parts + 1))
    return ((p, slice(edges[p], edges[p + 1])) for p in range(parts) if edges[p] < edges[p + 1])


def _planes(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all their lowest bytes first; the planes of small numbers are mostly zeros and compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed(hashes: np.ndarray) -> bytes:
    """Ascending hashes by their differences."""
    return _planes(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked(packed: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(_numbers(p), dtype=np.uint64) for p in packed)])


def _slot(hashes: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word of a filter that a membership lies in, and its bits there."""
    h = mixed(hashes + np.uint64(level * 0xA24BAED4963EE407 % 2**64))
    return ((h >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64), MASKS[(h & np.uint64(0xFFFF)).astype(np.int64)]


def build_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter with the counts of n-grams; rounding is by a hash, so it comes out the same each time."""
    levels = np.searchsorted(COUNTS, counts, side="right") - 1
    above = (counts - COUNTS[levels]) / (COUNTS[levels + 1] - COUNTS[levels])
    levels += (mixed(~hashes) >> np.uint64(11)) * 2.0**-53 < above
    out = np.zeros(int((levels + 1).sum()) * MEMBER_BITS // 64 + 1, np.uint64)
    for level in range(int(levels.max(initial=-1)) + 1):
        at, mask = _slot(hashes[levels >= level], level, len(out))
        np.bitwise_or.at(out, at, mask)
    return out


def false_count(bits: np.ndarray) -> float:
    """The count that a filter gives on average for an n-gram that never occurred."""
    return float(((np.bitwise_count(bits) / 64.0) ** PROBES).mean() ** 2)


class CountFilter:
    """The filters of all parts, or of a single one, behind one another."""

    def __init__(self, parts: list[np.ndarray]):
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits = np.concatenate(parts)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Approximate counts: right up to rounding, or too high with a small probability."""
        return COUNTS[self.levels(hashes)]

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        level = np.zeros(len(hashes), np.int64)
        part = _part(hashes, len(self.sizes))
        active = np.arange(len(hashes))
        while len(active):
            p = part[active]
            at, mask = _slot(hashes[active], int(level[active[0]]), self.sizes[p].astype(np.uint64))
            active = active[self.bits[self.starts[p] + at] & mask == mask]
            level[active] += 1
        return np.clip(level - 1, 0, len(COUNTS) - 1)


def _gather(parts: int):
    """Distinct words and pairs of some batches of training texts with their counts, by part."""

    def sent(waiting: dict[str, list]) -> Iterator[pd.DataFrame]:
        for kind, batches in waiting.items():
            found, counts = _summed(*map(np.concatenate, zip(*batches)))
            yield pd.DataFrame(
                [(p, kind, _packed(found[s]), _planes(counts[s].astype(np.uint32))) for p, s in _slices(found, parts)],
                columns=["part", "kind", "grams", "counts"],
            )

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list] = {}
        for _, tokens, lengths in _batches(frames):
            pairs = _pairs(tokens, lengths)[1]
            begins = np.full(len(lengths), BEGIN)
            for kind, grams in (("word", mixed(tokens)), ("pair", pairs), ("begin", mixed(begins))):
                waiting.setdefault(kind, []).append(np.unique(grams, return_counts=True))
            if sum(len(found) for found, _ in waiting["pair"]) > GATHERED:
                yield from sent(waiting)
                waiting = {}
        yield from sent(waiting)

    return gather


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, ascending, with the sums of their counts."""
    found, back = np.unique(grams, return_inverse=True)
    return found, np.bincount(back, counts, len(found)).astype(np.int64)


def _total(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _summed(_unpacked(rows["grams"]), np.concatenate([np.zeros(0, np.uint32), *(_numbers(c, np.uint32) for c in rows["counts"])]))


def fit(texts: DataFrame, parts: int) -> DataFrame:
    """The filter over all ``text`` rows: ``bits`` of each part, with its number of ``tokens``, of ``distinct`` ones, and its ``false_count``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        words = _total(rows[rows["kind"] == "word"])
        bits = build_filter(*_total(rows))
        return pd.DataFrame([(rows["part"].iloc[0], bits.tobytes(), int(words[1].sum()), len(words[0]), false_count(bits))], columns=["part", "bits", "tokens", "distinct", "wrong"])

    gathered = texts.select("text").mapInPandas(_gather(parts), "part int, kind string, grams binary, counts binary")
    return staged(gathered.groupBy("part").applyInPandas(build, "part int, bits binary, tokens long, distinct long, wrong double"), "filter")


def _whole_filter(fitted: DataFrame, parts: int) -> CountFilter:
    filters = [np.zeros(1, np.uint64)] * parts
    for row in fitted.select("part", "bits").toLocalIterator():
        filters[row.part] = np.frombuffer(row.bits, np.uint64)
    return CountFilter(filters)


class Totals(NamedTuple):
    """Of the training texts: number of tokens and of distinct ones, and the count that all words together get by mistake after any word."""

    tokens: int
    distinct: int
    wrong: float


def token_logs(tokens: np.ndarray, lengths: np.ndarray, counts: Callable[[np.ndarray], np.ndarray], totals: Totals) -> np.ndarray:
    """Log10 probability of each token after the one before it; ``counts`` gives the training counts of n-grams."""
    words, word = np.unique(mixed(tokens), return_inverse=True)
    before, pairs = _pairs(tokens, lengths)
    pairs, pair = np.unique(pairs, return_inverse=True)
    own = counts(words)[word]
    chance = (own + 0.1) / (totals.tokens + 0.1 * (totals.distinct + 1))
    known, at = np.unique(before, return_inverse=True)
    context = counts(mixed(known))[at]
    both = np.minimum(np.minimum(counts(pairs)[pair], context), own)
    return np.log10((both + PRIOR * chance) / (context + PRIOR + totals.wrong * (context > 0)))


def _scores(tokens: np.ndarray, lengths: np.ndarray, counts: Callable[[np.ndarray], np.ndarray], totals: Totals) -> np.ndarray:
    """Log10 probability of each text."""
    return np.add.reduceat(token_logs(tokens, lengths, counts, totals), np.cumsum(lengths) - lengths)


def _needed(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The distinct n-grams that ``token_logs`` asks for, ascending."""
    return np.unique(np.concatenate([mixed(tokens), _pairs(tokens, lengths)[1], mixed(np.array([BEGIN]))]))


def _scorer(model, parts: int):
    """Scores texts with the filter, and prepares the exact counts.

    Yields a row per text (with the places of its distinct words in the batch and how
    often it has them) and, per batch and part, the distinct words with their training counts.
    If the model has no filter, texts go on unscored, and a row per batch and part
    without counts (``b``) has the n-grams to look up.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, tokens, lengths in _batches(frames, ASKED):
            filter_, totals = model.value
            batch = uuid4().hex
            words, word = np.unique(mixed(tokens), return_inverse=True)
            text = np.repeat(np.arange(len(rows)), lengths)
            own, times = np.unique(text * len(words) + word, return_counts=True)
            cuts = np.searchsorted(own, np.arange(len(rows) + 1) * len(words))
            places, times = (own % len(words)).astype(np.uint32), times.astype(np.uint32)
            out = rows[["id", "train"]].assign(batch=batch, n_tokens=lengths)
            if filter_ is None:
                out = out.assign(score=None, text=rows["text"])
            else:
                scores = [_scores(*run, filter_.counts, totals) for run in _runs(tokens, lengths)]
                out = out.assign(score=np.concatenate(scores), text=None)
            yield out.assign(
                part=-1,
                a=[_planes(np.diff(places[i:j], prepend=np.uint32(0))) for i, j in zip(cuts, cuts[1:])],
                b=[_planes(times[i:j]) for i, j in zip(cuts, cuts[1:])],
            )
            counts = np.bincount(word, rows["train"].to_numpy(bool)[text], len(words)).astype(np.uint32)
            sent = [(batch, p, _packed(words[s]), _planes(counts[s])) for p, s in _slices(words, parts)]
            if filter_ is None:
                grams = _needed(tokens, lengths)
                sent += [(batch, p, _packed(grams[s]), None) for p, s in _slices(grams, parts)]
            yield pd.DataFrame(sent, columns=["batch", "part", "a", "b"]).assign(id=None, train=None, n_tokens=None, score=None, text=None)[[*out.columns, "part", "a", "b"]]

    return score


def _look_up(sent: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
    """Levels of the n-grams that all batches sent to a part of the filter; without training texts there it is empty."""
    filter_ = CountFilter([np.frombuffer(b, np.uint64) for b in fitted["bits"]] or [np.zeros(1, np.uint64)])
    levels = filter_.levels(_unpacked(sent["a"])).astype(np.uint16).tobytes()
    stops = np.cumsum([len(a) // 4 for a in sent["a"]], dtype=np.int64)
    back = [levels[i:j] for i, j in zip([0, *stops], stops)]
    return pd.DataFrame({"batch": sent["batch"], "part": sent["part"], "counts": None, "levels": back})


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals over all batches, handed back to each batch in the order of its words."""
    found, counts = _total(rows.rename(columns={"a": "grams", "b": "counts"}))
    back = [_planes(counts[np.searchsorted(found, _unpacked([a]))]) for a in rows["a"]]
    return pd.DataFrame({"batch": rows["batch"], "part": rows["part"], "counts": back, "levels": None})


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", part_bytes: int = 8 << 20, max_filter_bytes: int = 256 << 20) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the rows where ``train`` holds.

    Columns: ``doc_id``, ``train``, ``n_tokens`` (words and one end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (exact, smoothed word counts) and
    ``score`` (word pairs, by the filter).  Words are parted by ASCII white space; A-Z
    count as a-z; a null text is empty.  A filter of more than ``max_filter_bytes`` is not
    copied to the workers; n-grams are sent to its parts instead, which gives the same scores
    and takes more disk.  Without training rows all tokens are unknown.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.coalesce(docs[text], F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 + size // part_bytes
    fitted = fit(rows.filter("train"), parts)
    sums = fitted.agg(F.sum("tokens"), F.sum("distinct"), F.sum("wrong"), F.sum(F.octet_length("bits").cast("long"))).first()
    tokens, distinct, wrong, filter_bytes = (x or 0 for x in sums)
    totals = Totals(tokens, distinct, distinct * wrong / parts)
    filter_ = _whole_filter(fitted, parts) if filter_bytes <= max_filter_bytes else None
    model = docs.sparkSession.sparkContext.broadcast((filter_, totals))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, train boolean, batch string, n_tokens long, score double, text string, part int, a binary, b binary"
    scored = staged(rows.mapInPandas(_scorer(model, parts), schema), "scored", compression="zstd")
    sent = scored.filter("part >= 0").select("batch", "part", "a", "b")
    answer = "batch string, part int, counts binary, levels binary"
    counts = sent.filter("b is not null").groupBy("part").applyInPandas(_count, answer)
    if filter_ is None:
        asked = sent.filter("b is null").groupBy("part").cogroup(fitted.select("part", "bits").groupBy("part"))
        counts = counts.unionByName(asked.applyInPandas(_look_up, answer))
    looked_up = filter_ is None

    def base(own: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        counted = counted.sort_values("part")
        seen = np.concatenate([_numbers(c) for c in counted["counts"].dropna()]).astype(np.int64)
        logs = np.log10((seen + 0.1) / (tokens + 0.1 * (distinct + 1)))
        out = []
        for a, b in zip(own["a"], own["b"]):
            at, times = np.cumsum(_numbers(a, np.uint32)), _numbers(b, np.uint32)
            out.append((int(times[seen[at] > 0].sum()), float(logs[at] @ times)))
        if looked_up:
            words, lengths = np.concatenate([_tokens(t) for t in own["text"]]), own["n_tokens"].to_numpy()
            grams, found = _needed(words, lengths), COUNTS[np.frombuffer(b"".join(counted["levels"].dropna()), np.uint16)]
            own["score"] = _scores(words, lengths, lambda x: found[np.searchsorted(grams, x)], totals)
        return own[["id", "train", "n_tokens", "score"]].assign(n_known=[x[0] for x in out], base_score=[x[1] for x in out])

    texts = scored.filter("part < 0").drop("part").groupBy("batch").cogroup(counts.groupBy("batch"))
    result = texts.applyInPandas(base, f"id {kind}, train boolean, n_tokens long, score double, n_known long, base_score double")
    return result.select(F.col("id").alias("doc_id"), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
