"""Polynomial hashes of byte strings, computed for whole buffers at once.

With prefix sums of ``value(byte) * BASE**position`` the hash of any substring takes
one subtraction and one multiplication.  Arithmetic is modulo 2**64; an odd base
has an inverse there.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(20240701).integers(1, 2**64, 256, dtype=np.uint64)
#: ASCII white space parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums over the first 0, 1, 2, ... bytes of a uint8 array."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers(len(data))[0], out=out[1:])
    return out


def spans(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, stop); equal strings have equal hashes wherever they lie."""
    return (prefix[stop] - prefix[start]) * powers(len(prefix))[1][start]


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word (run of non-space bytes, A-Z as a-z) of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    return mixed(spans(prefix_hashes(data), edges[::2], edges[1::2]))
