"""A vocabulary as a minimal acyclic transducer: it reads a term and gives out the term's place in byte order.

Terms share their beginnings and endings, so the automaton is much smaller than
the list.  Each arc carries how many terms come before those behind it; these numbers add up to the place.
Many terms are looked up at once, in step: their first bytes, then their second ones, and so on.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np


class Automaton:
    """``bits`` tells which bytes a state can read, ``arcs`` where its arcs begin in ``target`` and ``before``."""

    def __init__(self, final: np.ndarray, bits: np.ndarray, arcs: np.ndarray, target: np.ndarray, before: np.ndarray):
        self.final, self.bits, self.arcs, self.target, self.before = final, bits, arcs, target, before

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Automaton:
        """From distinct terms in ascending byte order."""
        numbers: dict[tuple, int] = {}  # a finished state (final, arcs) and its number; equal ones are one
        path, last = [(False, [])], b""

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], numbers.setdefault((final, tuple(arcs)), len(numbers))))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(term, last)) if a != b), len(last))
            finish(shared)
            path += [(False, []) for _ in range(len(term) - shared)]
            path[-1] = (True, path[-1][1])
            last = term
        finish(0)
        states = [*numbers, (path[0][0], tuple(path[0][1]))]  # the first state comes last
        terms_behind, target, before = np.zeros(len(states), np.int64), [], []
        bits, arcs = np.zeros(4 * len(states), np.uint64), np.zeros(4 * len(states), np.int64)
        for number, (final, out) in enumerate(states):
            passed = int(final)
            masks = [0, 0, 0, 0]
            sizes = [0, 0, 0, 0]
            begin = len(target)
            for byte, to in out:
                masks[byte >> 6] |= 1 << (byte & 63)
                sizes[byte >> 6] += 1
                target.append(to)
                before.append(passed)
                passed += int(terms_behind[to])
            terms_behind[number] = passed
            bits[4 * number : 4 * number + 4] = masks
            arcs[4 * number : 4 * number + 4] = begin + np.cumsum([0, *sizes[:3]])
        return cls(np.array([s[0] for s in states]), bits, arcs, np.array(target, np.int64), np.array(before, np.int64))

    def places(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place (from 0) of each non-empty byte range [start, stop) of ``data``, -1 for strings that are no terms."""
        out = np.full(len(start), -1, np.int64)
        row, at, stop = np.arange(len(start)), start, stop
        state, place = np.full(len(start), len(self.final) - 1), np.zeros(len(start), np.int64)
        while len(row):
            byte = data[at].astype(np.uint64)
            word = 4 * state + (byte >> np.uint64(6)).astype(np.int64)
            bits, byte = self.bits[word], byte & np.uint64(63)
            goes_on = (bits >> byte & np.uint64(1)).astype(bool)
            if not goes_on.all():
                row, at, stop, place, word, bits, byte = (x[goes_on] for x in (row, at, stop, place, word, bits, byte))
            arc = self.arcs[word] + np.bitwise_count(bits & ((np.uint64(1) << byte) - np.uint64(1)))
            state, place, at = self.target[arc], place + self.before[arc], at + 1
            ended = at == stop
            if ended.any():
                accepted = ended & self.final[state]
                out[row[accepted]] = place[accepted]
                row, at, stop, state, place = (x[~ended] for x in (row, at, stop, state, place))
        return out

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, final=self.final, bits=self.bits, arcs=self.arcs.astype(np.int32), target=self.target.astype(np.int32), before=self.before)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Automaton:
        return cls(**np.load(io.BytesIO(data)))
