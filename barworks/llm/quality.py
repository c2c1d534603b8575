"""A document quality classifier with subword embeddings.

Words and character n-grams are hashed into a table of learned vectors; a
document is the average of its vectors, followed by a softmax layer.  Training is
stochastic gradient descent in numpy on a bounded sample of labelled documents;
whole documents are scored on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm import hashing

SHORTEST, LONGEST = 2, 5
#: A text is worked through in parts of about this many bytes, cut at blanks.
PART = 1 << 20


def _parts(text: str | None) -> Iterator[np.ndarray]:
    """The text as bytes with single blanks between and around its words, part by part."""
    line = b" " + b" ".join((text or "").encode("utf-8", "surrogatepass").split()) + b" "
    at = 0
    while len(line) - at > 2:
        stop = line.find(b" ", min(at + PART, len(line) - 1))
        yield np.frombuffer(line, np.uint8, stop + 1 - at, at)
        at = stop


def features(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Table rows of all words, pairs of words and n-grams inside words (a blank marks a word's start and end), repeats included."""
    shift = np.uint32(32 - bits)
    for data in _parts(text):
        blank = data == 32
        at = np.flatnonzero(blank)
        words = hashing.spans(hashing.prefix_hashes(data), at[:-1] + 1, at[1:])
        yield (hashing.mixed(words) >> np.uint64(64 - bits)).astype(np.int64)
        # pairs hash by difference, so that any word said twice in a row falls on the same row
        pairs = hashing.mixed(words[1:] - words[:-1] + np.uint64(1))
        yield (pairs >> np.uint64(64 - bits)).astype(np.int64)
        wide = data.astype(np.uint32) + np.uint32(1)
        inner = np.concatenate([[0], np.cumsum(blank)])
        gram = wide
        for n in range(2, LONGEST + 1):
            if len(data) < n:
                break
            gram = gram[:-1] * np.uint32(0x01000193) + wide[n - 1 :]
            if n >= SHORTEST:
                starts = np.arange(len(gram))
                whole = inner[starts + n - 1] == inner[starts + 1]  # no blank but at the ends
                yield ((gram[whole] * np.uint32(0x9E3779B1)) >> shift).astype(np.int64)


@dataclass
class QualityModel:
    """``vectors`` (one row per bucket) and the output layer."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.vectors).bit_length() - 1

    def margins(self) -> np.ndarray:
        """What each table row adds to the log-odds; scoring needs no more, as the layers are linear up to the softmax."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)


def train(texts: list[str | None], labels: list[int], bits: int = 18, dim: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit a model on texts with labels 0 or 1.  Without texts, every score is 0.5."""
    rng = np.random.default_rng(seed)
    model = QualityModel(*(rng.normal(0, s, n).astype(np.float32) for s, n in ((0.1, (1 << bits, dim)), (0.5, (dim, 2)), (0, 2))))
    docs = []
    for text in texts:
        rows = np.concatenate([*features(text, bits), np.zeros(0, np.int64)])
        found, counts = np.unique(rows, return_counts=True)
        docs.append((found.astype(np.int32), (counts / max(1, len(rows))).astype(np.float32)))
    steps, total = 0, max(1, epochs * len(docs))
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            rows, share = docs[i]
            step = np.float32(rate * (1 - steps / total))
            steps += 1
            hidden = share @ model.vectors[rows]
            out = hidden @ model.weights + model.bias
            error = np.exp(out - out.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(hidden, error)
            model.bias -= np.float32(0.1) * step * error
            if len(rows):  # divided by the shares' squared length, long and short documents move alike
                model.vectors[rows] -= np.outer(share * (step / (share @ share)), back)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", sample: int = 3000) -> QualityModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and labels of unknown documents are ignored; a
    document labelled twice has the smaller label.
    """
    known = labels.filter(labels[label].isin(0, 1)).groupBy(labels[doc_id].alias("label_id")).agg(F.min(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id").limit(sample)
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    rows = texts.join(F.broadcast(chosen), texts.id == chosen.label_id).select("id", "text", "label").toPandas()
    rows = rows.drop_duplicates("id").sort_values("id")
    return train(rows["text"].tolist(), rows["label"].astype(int).tolist())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for whole texts; null and empty texts get the model's prior."""
    margins, prior, bits = model.margins(), float(model.bias[1] - model.bias[0]), model.bits

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                total, count = 0.0, 0
                for rows in features(t, bits):
                    total += float(margins[rows].sum(dtype=np.float64))
                    count += len(rows)
                out.append(1 / (1 + np.exp(-(prior + total / max(1, count)))))
            yield pd.Series(out, dtype="float64")

    return F.pandas_udf(score, "double")(text)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``least``."""
    return docs.filter(quality_score(docs[text], model) >= least)
