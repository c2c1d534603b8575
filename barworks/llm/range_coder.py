"""An adaptive range coder for token ids below 65536.

Each id is predicted from its context: the id that last followed the two ids before
it, the one that last followed the id before it, and otherwise the frequencies
of both bytes of the ids so far.  How often each prediction was right lately decides how much of
the coder's range it gets.  Ids are coded in blocks that start afresh and can be read on their
own.  numpy codes many blocks in step, one id of each at a time, so tables here have a row per step and a column per block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
#: Places in a block's memory for each of the two contexts.
SLOTS = 4096
#: Shares are parts of 65536; the two guesses get at most GUESSES of them, other ids part the rest by CELLS.
GUESSES, CELL_BITS = 61_000, 12
CELLS = 1 << CELL_BITS
U = np.uint64


class _Frequencies:
    """How often each value of one byte of the ids has come so far, per block."""

    def __init__(self, blocks: int):
        self.blocks, self.rows = blocks, np.arange(blocks) * 256
        self.counts = np.ones(blocks * 256, np.int64)

    def count(self, values: np.ndarray) -> None:
        """Take in more values and part the cells among all 256 by their frequency."""
        self.counts += 8 * np.bincount((self.rows + values).ravel(), minlength=self.blocks * 256)
        sums = np.cumsum(self.counts.reshape(self.blocks, 256), axis=1)
        limits = np.zeros((self.blocks, 257), np.int64)
        limits[:, 1:] = sums * (CELLS - 256) // sums[:, -1:] + np.arange(1, 257)
        self.limits = limits.ravel()
        self.values = np.repeat(np.tile(np.arange(256, dtype=np.uint8), self.blocks), np.diff(limits, axis=1).ravel())

    def range(self, rows: np.ndarray, values: np.ndarray, first: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Shares [start, stop) of values, where all of them together have those from ``first`` on."""
        at, rest = rows * 257 + values, 65536 - first
        return first + (self.limits[at] * rest >> CELL_BITS), first + (self.limits[at + 1] * rest >> CELL_BITS)

    def find(self, rows: np.ndarray, share: np.ndarray, first: np.ndarray | int) -> np.ndarray:
        """The value whose range ``share`` lies in."""
        cell = ((share - first + 1) * CELLS - 1) // (65536 - first)
        return self.values[rows * CELLS + cell].astype(np.int64)


class _Model:
    """Predictions for the next id of each block."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        self.base, self.states = self.row * SLOTS, self.row * 4
        self.after_two, self.after_one = (np.zeros(blocks * SLOTS, np.uint16) for _ in range(2))
        self.share_two, self.share_one = (np.full(blocks * 4, GUESSES // 8) for _ in range(2))
        self.last = self.before = np.zeros(blocks, np.int64)
        self.high, self.low, self.counted = _Frequencies(blocks), _Frequencies(blocks), 0

    def predict(self, ids: np.ndarray, step: int) -> None:
        """Guess id number ``step``: ``two`` has the shares below ``first``, ``one`` those from there to ``second``."""
        if step % 128 == 0 or step in (16, 32, 64):
            self.high.count(ids[self.counted : step] >> 8)
            self.low.count(ids[self.counted : step] & 255)
            self.counted = step
        self.at_one = self.base + (self.last & (SLOTS - 1))
        self.at_two = self.base + ((self.last * 13 + self.before) & (SLOTS - 1))
        self.two, self.one = self.after_two.take(self.at_two), self.after_one.take(self.at_one)
        # each block learns how good its guesses are when they agree, and when a context is new
        self.state = self.states + (self.two == self.one) + 2 * (self.two != 0)
        self.lately_two, self.lately_one = self.share_two.take(self.state), self.share_one.take(self.state)
        self.first = self.lately_two + 1
        self.second = self.first + self.lately_one + 1

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        """Take in the true ids and which guess met them."""
        self.after_two[self.at_two] = self.after_one[self.at_one] = ids
        self.share_two[self.state] = self.lately_two + ((two * GUESSES - self.lately_two) >> 5)
        self.share_one[self.state] = self.lately_one + ((one * GUESSES - self.lately_one) >> 5)
        self.before, self.last = self.last, ids


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """One byte string per column of ``ids``."""
    length, blocks = ids.shape
    model, low, size = _Model(blocks), np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    # digits of 32 bits, about one an id at most, behind an empty one; a carry is added to the digit before and passed on at the end
    out, used = np.zeros((blocks, length + length // 8 + 4), U), np.ones(blocks, np.int64)

    def narrow(rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        unit = size[rows] >> U(16)
        step = begin.astype(U) * unit
        bottom, width = low[rows] + step, (end - begin).astype(U) * unit
        over = rows[bottom < step]
        out[over, used[over] - 1] += U(1)
        low[rows], size[rows] = bottom, width
        due = rows[width < U(1 << 32)]
        out[due, used[due]] = low[due] >> U(32)
        used[due] += 1
        low[due] <<= U(32)
        size[due] <<= U(32)

    for i, now in enumerate(ids):
        model.predict(ids, i)
        two = now == model.two
        one = (now == model.one) & ~two
        begin, end = np.where(two, 0, model.first), np.where(two, model.first, model.second)
        other = np.flatnonzero(~(two | one))
        begin[other], end[other] = model.high.range(other, now[other] >> 8, model.second[other])
        narrow(model.row, begin, end)
        narrow(other, *model.low.range(other, now[other] & 255, 0))
        model.learn(now, two, one)
    for k in (32, 0):
        out[model.row, used] = low >> U(k) & U(2**32 - 1)
        used += 1
    while (carry := out >> U(32)).any():
        out &= U(2**32 - 1)
        out[:, :-1] += carry[:, 1:]
    return [w[1:u].tobytes() for w, u in zip(out.astype("<u4"), used)]


def decode_blocks(coded: list[bytes], length: int) -> np.ndarray:
    """The ids that ``encode_blocks`` was given."""
    blocks = len(coded)
    data = np.zeros((blocks, max(map(len, coded)) // 4 + 1), U)
    for row, c in zip(data, coded):
        row[: len(c) // 4] = np.frombuffer(c, "<u4")
    model, size = _Model(blocks), np.full(blocks, 2**64 - 1, U)
    code = data[:, 0] << U(32) | data[:, 1]  # what lies above the coder's low end
    used = np.full(blocks, 2)
    ids = np.zeros((length, blocks), np.int64)

    def narrow(rows: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        unit = size[rows] >> U(16)
        code[rows] -= begin.astype(U) * unit
        width = (end - begin).astype(U) * unit
        size[rows] = width
        due = rows[width < U(1 << 32)]
        code[due] = code[due] << U(32) | data[due, used[due]]
        used[due] += 1
        size[due] <<= U(32)

    for i, now in enumerate(ids):
        model.predict(ids, i)
        share = (code // (size >> U(16))).astype(np.int64)
        two, below = share < model.first, share < model.second
        begin, end = np.where(two, 0, model.first), np.where(two, model.first, model.second)
        now[:] = np.where(two, model.two, model.one)
        other = np.flatnonzero(~below)
        high = model.high.find(other, share[other], model.second[other])
        begin[other], end[other] = model.high.range(other, high, model.second[other])
        narrow(model.row, begin, end)
        low = model.low.find(other, (code[other] // (size[other] >> U(16))).astype(np.int64), 0)
        narrow(other, *model.low.range(other, low, 0))
        now[other] = high << 8 | low
        model.learn(now, two, below & ~two)
    return ids


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def compress(ids: np.ndarray) -> list[bytes]:
    """Blocks of BLOCK ids, the last one filled up with zeros, each behind a CRC-32 of its coded bytes and one of its ids."""
    if len(ids) and int(ids.max()) > 65535:
        raise ValueError("ids must be below 65536")
    table = np.concatenate([ids, np.zeros(-len(ids) % BLOCK, ids.dtype)]).reshape(-1, BLOCK)
    if not len(table):
        return []
    coded = encode_blocks(np.ascontiguousarray(table.T, np.int64))
    return [_checksum(c) + _checksum(row.astype("<u2").tobytes()) + c for row, c in zip(table, coded)]


def expand(blocks: list[bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of neighbouring blocks; a block that is damaged or decoded wrongly raises an error."""
    if not blocks:
        return np.zeros(0, np.uint32)
    for i, b in enumerate(blocks):
        if _checksum(b[8:]) != b[:4]:
            raise ValueError(f"block {i} is damaged")
    table = decode_blocks([b[8:] for b in blocks], BLOCK).T
    for i, (row, b) in enumerate(zip(table, blocks)):
        if _checksum(row.astype("<u2").tobytes()) != b[4:8]:
            raise ValueError(f"block {i} was decoded wrongly")
    return table.ravel()[:count].astype(np.uint32)
