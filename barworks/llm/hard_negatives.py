"""Hard negatives for contrastive training: vectors close to an anchor that carry another label.

Scores are exact integer inner products.  Every vector is first compared with every anchor by a
code: the signs of the randomly rotated vector, and how well these signs align with it.
The anchor's inner product with the signs gives an estimate, and the part of a vector
that its code misses, which by the Cauchy-Schwarz inequality can only add so much, an interval that surely holds
the score.  Vectors and anchors whose intervals reach what an anchor still needs are then scored as one
matrix product, as one bit a component often leaves many pairs open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barworks.llm.staging import staged

#: Components count as whole multiples of 1 / SCALE, up to LARGEST of them.
SCALE, LARGEST = 256, 2**24
#: Beyond every score.
FAR = 2**62
#: Vectors and anchors that are compared in one go.
ROWS, ANCHORS = 2048, 256


def whole_numbers(vectors: list[np.ndarray | None], dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors, filled up with zeros, and which of them are usable: not null, and every component finite."""
    out, usable = np.zeros((len(vectors), dims)), np.zeros(len(vectors), bool)
    for i, v in enumerate(vectors):
        if v is not None and np.isfinite(v := np.asarray(v, np.float64)).all():
            out[i, : len(v)], usable[i] = np.clip(np.floor(SCALE * v), -LARGEST, LARGEST), True
    return out, usable


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dims, dims)))[0]


class Codes:
    """Signs of rotated vectors (1 or -1), their alignment with the vector, and what they miss of its length."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.signs = np.where(turned > 0, np.float32(1), np.float32(-1))
        alignment = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        self.missed = np.sqrt(np.maximum((vectors**2).sum(axis=1) - alignment**2, 0)).astype(np.float32)
        self.alignment = alignment.astype(np.float32)


class Probes:
    """Anchors prepared for comparison with codes: the direction of the rotated vector, and its length."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        length = np.linalg.norm(turned, axis=1)[:, None]
        self.length = length.astype(np.float32)
        self.direction = (turned / np.maximum(length, 1e-9) / np.sqrt(turned.shape[1])).astype(np.float32)
        #: how far single precision can be off, for vectors of length 1
        self.rounding = np.float32(turned.shape[1] * 2.0**-22)

    def bounds(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of every anchor (row) and vector (column)."""
        along = self.direction @ codes.signs.T
        slack = np.sqrt(np.maximum(1 - along * along, 0) + 4 * self.rounding) * codes.missed
        slack += self.rounding * (codes.alignment + codes.missed)
        along *= codes.alignment
        return (along - slack) * self.length, (along + slack) * self.length


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows: as floats while these hold every sum, else as integers."""
    longest = [np.sqrt((v**2).sum(axis=1).max(initial=0)) for v in (x, y)]
    return x @ y.T if longest[0] * longest[1] < 2**52 else x.astype(np.int64) @ y.astype(np.int64).T


def _first(search: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first ``k`` rows of each search are (greatest scores, ties by smaller id), and their places from 1."""
    order = np.lexsort((ids, -score, search))
    place = 1 + np.arange(len(order)) - np.searchsorted(search[order], search[order])
    return order[place <= k], place[place <= k]


class _Group:
    """The searches of some neighbouring anchors, and the best rows found for them so far."""

    def __init__(self, anchors: pd.DataFrame, searches: pd.DataFrame, at: int, dims: int, turn: np.ndarray):
        some = anchors.iloc[at : at + ANCHORS]
        self.ids, self.labels = some["id"].to_numpy()[:, None], some["label"].to_numpy()[:, None]
        self.vectors = np.frombuffer(b"".join(some["vector"]), np.int32).reshape(-1, dims).astype(np.float64)
        self.probes = Probes(self.vectors, turn)
        self.first = np.searchsorted(searches["anchor"], np.arange(at, at + len(some) + 1))
        self.start = self.first[0]
        mine = searches.iloc[self.start : self.first[-1]]
        self.anchor, self.low, self.high = mine["anchor"].to_numpy() - at, mine["low"].to_numpy().copy(), mine["high"].to_numpy()
        # a row with the least score that counts needs an id up to this
        self.last = np.full(len(mine), np.iinfo(np.int64).max)
        self.first -= self.start
        self.best = tuple(np.zeros(0, np.int64) for _ in range(3))

    def take(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codes: Codes, same_label: bool, k: int) -> None:
        """Look for better rows among these."""
        # what an anchor needs: the least low and the greatest high of its searches
        least, most = np.full((len(self.ids), 1), FAR), np.full((len(self.ids), 1), -FAR)
        np.minimum.at(least[:, 0], self.anchor, self.low)
        np.maximum.at(most[:, 0], self.anchor, self.high)
        lower, upper = self.probes.bounds(codes)
        open_ = (upper >= least) & (lower <= most) & ((self.labels == labels) == same_label)
        a, b = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        score = inner_products(self.vectors[a], rows[b])
        i, j = np.nonzero((score >= least[a]) & (score <= most[a]) & open_[np.ix_(a, b)])
        score, a, b = score[i, j].astype(np.int64), a[i], b[j]
        # each pair counts for all searches of its anchor
        times = self.first[a + 1] - self.first[a]
        pair = np.repeat(np.arange(len(a)), times)
        search = np.arange(len(pair)) + np.repeat(self.first[a] - np.cumsum(times) + times, times)
        score, found = score[pair], ids[b[pair]]
        hit = (score > self.low[search]) | (score == self.low[search]) & (found <= self.last[search])
        hit &= (score <= self.high[search]) & (found != self.ids[a[pair], 0])
        if hit.any():
            merged = [np.concatenate(both) for both in zip(self.best, (search[hit], found[hit], score[hit]))]
            kept, place = _first(*merged, k)
            self.best = tuple(column[kept] for column in merged)
            search, found, score = (column[place == k] for column in self.best)
            self.low[search], self.last[search] = score, found


def _searcher(shipped, dims: int, same_label: bool, k: int):
    """Per partition of vectors, the first ``k`` for each search.

    ``shipped`` holds the anchors (``id``, ``label``, ``vector``) and the searches in order of their
    anchor: its number, and the least and greatest score that count.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, searches = shipped.value
        turn = rotation(dims)
        groups = [_Group(anchors, searches, at, dims, turn) for at in range(0, len(anchors), ANCHORS)]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.iloc[start : start + ROWS]
                rows = np.frombuffer(b"".join(some["vector"]), np.int32).reshape(-1, dims).astype(np.float64)
                codes = Codes(rows, turn)
                for group in groups:
                    group.take(some["id"].to_numpy(), some["label"].to_numpy(), rows, codes, same_label, k)
        for group in groups:
            found, ids, score = group.best
            yield pd.DataFrame({"search": group.start + found, "id": ids, "score": score})

    return search


def _found(vectors: DataFrame, anchors: pd.DataFrame, searches: pd.DataFrame, dims: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` of all vectors for each search: ``search``, ``id``, ``score`` and ``place`` (from 1)."""
    shipped = vectors.sparkSession.sparkContext.broadcast((anchors, searches))
    rows = vectors.mapInPandas(_searcher(shipped, dims, same_label, k), "search long, id long, score long")
    place = F.row_number().over(W.partitionBy("search").orderBy(F.desc("score"), "id"))
    return staged(rows.withColumn("place", place).filter(F.col("place") <= k), "nearest")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    group: int = 100_000,
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the ``negatives`` nearest rows of other labels.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  A negative counts if its score lies between ``least`` and ``most`` percent of the
    positive's.  Higher scores come first, ties by smaller id.  Rows without id, label or vector, or
    with a component that is null or not finite, take no part; shorter vectors are filled up with
    zeros.  Rows that repeat an id all count, but none is its own anchor's match.  The
    anchors are sent to the workers in groups of about ``group``; each group is one pass over the vectors.
    """
    source = vectors.select(
        vectors[vec_id].cast("long").alias("id"), vectors[label].cast("long").alias("label"), vectors[vector].alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).filter("id is not null and label is not null and vector is not null")
    dims = -(-max(1, source.agg(F.max(F.size("vector"))).first()[0] or 1) // 64) * 64

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers, usable = whole_numbers(batch["vector"].tolist(), dims)
            out = batch.assign(vector=[v.tobytes() for v in numbers.astype(np.int32)])
            yield out[usable]

    ready = staged(source.mapInPandas(prepare, "id long, label long, vector binary, anchor boolean"), "vectors")
    groups = 1 + ready.filter("anchor").count() // group
    out = []
    for number in range(groups):
        chosen = ready.filter("anchor").filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == number)
        anchors = chosen.select("id", "label", "vector").toPandas()
        searches = pd.DataFrame({"anchor": np.arange(len(anchors)), "low": -FAR, "high": FAR})
        near = _found(ready, anchors, searches, dims, True, positives).toPandas().sort_values("search", ignore_index=True)
        # whole scores between least and most percent; none if the positive's is negative
        score = near["score"].to_numpy(np.int64)
        searches = pd.DataFrame({"anchor": near["search"].astype(np.int64), "low": -(-least * score // 100), "high": most * score // 100})
        hard = _found(ready, anchors, searches, dims, False, negatives)
        pairs = pd.DataFrame({"search": np.arange(len(near)), "anchor_id": anchors["id"].to_numpy()[near["search"].to_numpy(np.int64)], "positive_id": near["id"], "positive_score": score})
        named = vectors.sparkSession.createDataFrame(pairs, "search long, anchor_id long, positive_id long, positive_score long")
        out.append(hard.join(named, "search").select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, out)
