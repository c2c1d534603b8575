"""Sorting of suffixes by hash comparison.

Prefix hashes tell in one step whether two stretches are equal, so the common
extension of two suffixes is found by binary search and a comparison takes a number of steps that is the logarithm of the length.
The merge sort below runs over many small groups at once: in each round, every
suffix looks up its rank in the neighbouring run of its group.
"""

from __future__ import annotations

import numpy as np

from barworks.llm.hashing import prefix_hashes, spans


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many of the ``length`` bytes from ``a`` and from ``b`` are equal before the first difference."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    for _ in range(length.bit_length()):
        middle = (low + high + 1) >> 1
        equal = spans(prefix, a, a + middle) == spans(prefix, b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, np.maximum(middle - 1, low))
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """The order of ``starts`` by group, then by the ``length`` bytes from each start; ties keep their order.

    ``group`` must be ascending.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(group, group, "left")
    size = np.searchsorted(group, group, "right") - first
    place = order - first
    width = 1
    while len(active := np.flatnonzero(size > width)):
        run = place[active] // width
        other = (run ^ 1) * width
        low = first[active] + np.minimum(other, size[active])
        high = first[active] + np.minimum(other + width, size[active])
        begin, own, right = low.copy(), starts[order[active]], run & 1
        while (open_ := low < high).any():
            i = np.flatnonzero(open_)
            middle = (low[i] + high[i]) >> 1
            a, b = own[i], starts[order[middle]]
            same = common_extension(prefix, a, b, length)
            at = np.minimum(same, length - 1)
            x, y = data[a + at].astype(np.int16), data[b + at].astype(np.int16)
            after = np.where(same == length, right[i] == 1, y < x)  # of equals, the left run's come first
            low[i], high[i] = np.where(after, middle + 1, low[i]), np.where(after, high[i], middle)
        rank = place[active] % width + (low - begin)
        new = order.copy()
        new[first[active] + run // 2 * 2 * width + rank] = order[active]
        order = new
        width *= 2
    return order


def repeated(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each start occur at another start of its group, confirmed byte by byte."""
    out = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return out
    prefix = prefix_hashes(data)
    order = sort_suffixes(data, prefix, starts, group, length)
    a, b = starts[order[:-1]], starts[order[1:]]
    near = (group[order[:-1]] == group[order[1:]]) & (spans(prefix, a, a + length) == spans(prefix, b, b + length))
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    found = np.flatnonzero(near)
    for i in range(0, len(found), 50_000):
        part = found[i : i + 50_000]
        part = part[(strings[a[part]] == strings[b[part]]).all(axis=1)]
        out[order[part]] = out[order[part + 1]] = True
    return out
