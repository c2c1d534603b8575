"""Shingle sets of texts and their similarity sketches."""

from __future__ import annotations

import numpy as np

from barworks.llm.hashing import mixed, word_hashes

EMPTY = np.uint64(2**64 - 1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted.

    A text with fewer words has one shingle, all its words; without words it has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(out))


def sketch(items: np.ndarray, places: int) -> np.ndarray:
    """A similarity sketch: two sets agree in each of ``places`` coordinates with a probability equal to their similarity.

    In round i every item goes to a random place with a value between i and i + 1,
    and each place keeps its smallest.  Sets with many items fill all places in one
    round; after ``places`` rounds, each further round fills one given place with the
    set's smallest value, so that all places fill for any set.  Values of later rounds are larger,
    so a few rounds can be taken at once.
    """
    out = np.full(places, EMPTY)
    if not len(items):
        return out
    at_once = max(1, 6 * places // len(items))
    for first in range(0, 2 * places, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * places), dtype=np.uint64)[:, None]
        values = mixed(items[None, :] + mixed(rounds + np.uint64(1)))
        place = np.where(rounds < places, (values >> np.uint64(40)) % np.uint64(places), rounds % np.uint64(places))
        np.minimum.at(out, place.astype(np.int64).ravel(), ((rounds << np.uint64(40)) | (values & np.uint64(2**40 - 1))).ravel())
        if (out != EMPTY).all():
            break
    return out


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each ``rows`` neighbouring coordinates; sets that share one are candidates."""
    parts = values.reshape(-1, rows)
    out = np.arange(len(parts), dtype=np.uint64)
    for i in range(rows):
        out = mixed(out) + parts[:, i]
    return mixed(out)


def set_key(items: np.ndarray) -> bytes:
    """A 128-bit name for a set, the same for equal sets."""
    return np.array([items.sum(dtype=np.uint64), mixed(items).sum(dtype=np.uint64)]).tobytes()
