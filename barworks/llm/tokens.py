"""Token ids of whole texts, from a tokenizer file.

A tokenizer that splits texts at white space gives a text the ids of its
blank-separated chunks, one after another.  Words repeat, so each worker encodes
every distinct chunk once and keeps its ids; the memory it uses is bounded by
emptying the store when it is full.  A new chunk that is a plain word goes to the
tokenizer's merge model directly, which is several times faster than its whole
pipeline; this path is taken only if it agrees with the pipeline on sample words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: A Latin word with marks around it; no apostrophe (contractions) and no ``<`` (special tokens).
PLAIN = re.compile(r"([!-&(-/:;=-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
PROBES = ("word", "(Größe),", "ÉCOLE...", "reed***", "[x]", "Thing.")


def _byte_symbols() -> dict[int, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and the n-th other byte as code point 256 + n."""
    other = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + n for n, b in enumerate(other)}


class ChunkEncoder:
    """Ids by ``tokenizer_json``, a tokenizer for which blanks and line breaks separate words and carry no ids.

    ``max_chunks`` bounds the distinct chunks kept in memory.
    """

    def __init__(self, tokenizer_json: str, max_chunks: int = 500_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_chunks = max_chunks
        self.model, self.symbols = self.tokenizer.model, _byte_symbols()
        self._clear()
        full = [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch(list(PROBES), add_special_tokens=False)]
        self.plain_agrees = full == [self._plain(PLAIN.fullmatch(p)) for p in PROBES]

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _plain(self, match: re.Match) -> bytes:
        """Packed ids of marks, word, marks, each kept for the next chunk that has it."""
        ids = b""
        for part in match.groups():
            part = part.lower()
            if (known := self.parts.get(part)) is None:
                symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
                known = self.parts[part] = np.array([t.id for t in self.model.tokenize(symbols)], np.uint32).tobytes()
            ids += known
        return ids

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks and append their ids to the store."""
        plain = list(map(PLAIN.fullmatch, chunks)) if self.plain_agrees else [None] * len(chunks)
        others = iter(self.tokenizer.encode_batch([c for c, m in zip(chunks, plain) if m is None], add_special_tokens=False))
        found = [self._plain(m) if m else np.array(next(others).ids, np.uint32).tobytes() for m in plain]
        first = len(self.index)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = self.used + np.cumsum(lengths)
        while first + len(found) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : ends[-1]] = np.frombuffer(b"".join(found), np.uint32)
        self.ends[first + 1 : first + 1 + len(found)] = ends
        self.used = int(ends[-1])
        self.index.update(zip(chunks, range(first, first + len(found))))

    def encode(self, texts: Iterable[str | None], end_id: int | None = None):
        """The ids (uint32) of each text, null as empty, followed by ``end_id`` if there is one."""
        tail = np.array([] if end_id is None else [end_id], np.uint32)
        for text in texts:
            chunks = (text or "").replace("\n", " ").split(" ")
            rows = list(map(self.index.get, chunks))
            if None in rows:
                if len(self.index) > self.max_chunks:
                    self._clear()
                    rows = [None] * len(chunks)
                self._learn(list(dict.fromkeys(c for c, r in zip(chunks, rows) if r is None)))
                rows = list(map(self.index.__getitem__, chunks))
            at = np.array(rows, np.int64)
            starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
            shift = np.cumsum(lengths) - lengths
            where = np.repeat(starts - shift, lengths) + np.arange(lengths.sum())
            yield np.concatenate([self.ids[where], tail])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> ChunkEncoder:
    """The worker's encoder for this tokenizer; it lives as long as the worker."""
    return ChunkEncoder(tokenizer_json)


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, read once where the job is planned and shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
