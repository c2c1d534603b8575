"""Byte-level BPE: texts to token ids and back.

A file of ranked byte strings says which neighbouring pieces BPE merges, lowest rank
first.  Here the merges become a transducer that reads a piece of text once,
byte by byte, and gives out a token as soon as nothing that can follow changes it.  Its states are
made when a text first needs them and kept for the next one.  Many new words are read side by side
instead, a byte of each at a time, with numpy; no states have to be made for that.  Ids turn back into
text one at a time, by a machine that holds back characters whose last byte is still to come.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are split into these pieces first; no token reaches over two of them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Longer stretches that always end where a piece ends: a word with its marks and the blank before it.
WORDS = re.compile(rf"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}][^{SPACE}])|[{SPACE}]+")
#: Pieces of more bytes are read one by one, and so are fewer new pieces than FEW.
LONG, FEW = 64, 30
#: The latest answers to whether two tokens can be neighbours, as a power of two.
PAIR_BITS = 20
#: Characters of the texts that are encoded together, unless one text has more.
PORTION = 2_000_000


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once where the job is planned and shipped with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Reads bytes, gives out token ids.

    While a piece is read, its first tokens may be certain and the last ones still open.  A state
    is the last certain token and what can follow it: for each place where a whole token may end, the
    open tokens up to there and the bytes behind them, which must begin some token.  What all these
    readings share is certain and is given out.  Two tokens can be neighbours if BPE, given
    their bytes alone, returns the two.  Ranks must grow with the merges, as trained vocabularies' do.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 250_000):
        self.ranks, self.max_states, self.never = ranks, max_states, max(ranks.values()) + 1
        # the beginnings of tokens are numbered; node 0 is the empty one
        self.child: dict[int, int] = {}
        self.token = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if (after := self.child.get(node << 8 | byte)) is None:
                    after = self.child[node << 8 | byte] = len(self.token)
                    self.token.append(-1)
                node = after
            self.token[node] = rank
        self.bytes = {rank: token for token, rank in ranks.items()}
        self._sides: dict[int, tuple[list, list]] = {}
        # the same beginnings as arrays: which bytes can follow a node, and where its followers are listed
        arcs = np.array(sorted(self.child), np.int64)
        self.follower, self.token_at = np.array([self.child[a] for a in arcs.tolist()], np.int64), np.array(self.token, np.int64)
        self.bits = np.zeros(4 * len(self.token), np.uint64)
        np.bitwise_or.at(self.bits, arcs >> 6, np.uint64(1) << (arcs & 63).astype(np.uint64))
        self.first = np.searchsorted(arcs, np.arange(len(self.bits)) << 6)
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self._clear()

    def _clear(self) -> None:
        start = (-1, (((), 0),))
        self.numbers, self.states = {start: 0}, [start]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.together: dict[int, bool] = {}

    def sides(self, token: int) -> tuple[list, list]:
        """The pieces that lie at the token's left and right end while BPE builds it, each with the rank of the merge that ends it."""
        if token not in self._sides:
            data = self.bytes[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            left, right = [], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._sides[token] = ([*left, (data, self.never)], [*right, (data, self.never)])
        return self._sides[token]

    def neighbours(self, before: int, token: int) -> bool:
        """Whether BPE leaves the border between two tokens alone: no merge over it comes before those on both sides."""
        left, right = iter(self.sides(before)[1]), iter(self.sides(token)[0])
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            over = self.ranks.get(a + b, self.never)
            if over < a_ends and over <= b_ends and over < self.never:
                return False
            if a_ends == b_ends == self.never:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def _longer(self, number: int, byte: int) -> tuple[list, tuple[int, ...]]:
        """The readings of a state that go on with a byte, and the tokens of the one that ends with it."""
        last, readings = self.states[number]
        longer, whole = [], None
        child, ends, together = self.child, self.token, self.together
        for tokens, node in readings:
            if node := child.get(node << 8 | byte):
                longer.append((tokens, node))
                if whole is None and (token := ends[node]) >= 0:
                    before = tokens[-1] if tokens else last
                    pair = (before + 1) << 32 | token
                    if (fit := together.get(pair)) is None:
                        fit = together[pair] = before < 0 or self.neighbours(before, token)
                    if fit:
                        whole = (*tokens, token)
        return longer, whole

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Make the transition from a state for a byte: the next state's number and the ids that became certain."""
        longer, whole = self._longer(number, byte)
        last, given = self.states[number][0], ()
        longer.append((whole, 0))
        while longer[0][0] and all(tokens and tokens[0] == whole[0] for tokens, _ in longer):
            given, last, whole = (*given, whole[0]), whole[0], whole[1:]
            longer = [(tokens[1:], node) for tokens, node in longer]
        state = (last, tuple(longer))
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        self.steps[number << 8 | byte] = step = (found, given)
        return step

    def ids(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text, which must not be empty."""
        if piece in self.ranks:  # a piece that is a token stays one, whatever BPE would make of it
            return [self.ranks[piece]]
        if len(self.states) > self.max_states:
            self._clear()
        state, out, steps = 0, [], self.steps
        for byte in piece[:-1]:
            state, given = steps.get(state << 8 | byte) or self._step(state, byte)
            if given:
                out += given
        out += self._longer(state, piece[-1])[1]
        return out

    def _fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the tokens can follow those before them (-1: none)."""
        pair = before + 1 << 32 | token
        at = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.pairs[at]
        new = np.flatnonzero(known >> 1 != pair)
        if len(self.together) > 2 * self.max_states:
            self.together.clear()
        for i, p in zip(new.tolist(), pair[new].tolist()):
            if (fit := self.together.get(p)) is None:
                fit = self.together[p] = p >> 32 == 0 or self.neighbours((p >> 32) - 1, p & 0xFFFFFFFF)
            known[i] = p << 1 | fit
        self.pairs[at[new]] = known[new]
        return (known & 1).astype(bool)

    def ids_of_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many pieces, one after another, and each piece's number of ids.

        Every place in a piece gets the last token of the bytes up to there.  A reading is a place
        and the beginning of a token from there on; each step takes one more byte of all pieces.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, start = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths
        # a piece has one place more than bytes; the longest pieces come first, so those that go on are the first ones
        order = np.argsort(-lengths, kind="stable")
        place = (start + np.arange(len(pieces)))[order]
        last, back = np.full(len(data) + len(pieces), -1, np.int64), np.zeros(len(data) + len(pieces), np.int64)
        start, left = start[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        row, begin, node = (np.zeros(0, np.int64) for _ in range(3))
        for i, going in enumerate(left.tolist()):
            stay = row < going
            row = np.concatenate([row[stay], np.arange(going)])
            begin = np.concatenate([begin[stay], place[:going] + i])
            node = np.concatenate([node[stay], np.zeros(going, np.int64)])
            byte = data[start[row] + i]
            word, bit = 4 * node + (byte >> 6), np.uint64(1) << (byte & 63).astype(np.uint64)
            bits = self.bits[word]
            on = np.flatnonzero(bits & bit)
            row, begin = row[on], begin[on]
            node = self.follower[self.first[word[on]] + np.bitwise_count(bits[on] & (bit[on] - np.uint64(1)))]
            token = self.token_at[node]
            # of the tokens that end here, the longest that can follow the one before it
            ends = np.flatnonzero(token >= 0)
            ends = ends[np.lexsort((begin[ends], row[ends]))]
            while len(ends):
                head = np.diff(row[ends], prepend=-1) != 0
                best = ends[head]
                fit = self._fit(last[begin[best]], token[best])
                best = best[fit]
                here = place[row[best]] + i + 1
                last[here], back[here] = token[best], begin[best]
                done = np.zeros(going, bool)
                done[row[best]] = True
                ends = ends[~head & ~done[row[ends]]]
        # follow the tokens from each piece's end to its beginning
        found, at, row = [], place + lengths[order], np.arange(len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        while len(row):
            found.append((order[row], last[at]))
            counts[order[row]] += 1
            at = back[at]
            more = at > place[row]
            at, row = at[more], row[more]
        stop = np.cumsum(counts)
        out = np.zeros(stop[-1] if len(stop) else 0, np.int32)
        for k, (piece, token) in enumerate(found, 1):
            out[stop[piece] - k] = token
        return out, counts


class ByteEncoder:
    """Ids of whole texts.

    Words repeat, so their ids are remembered: of the latest ``max_words`` to twice as many.
    """

    def __init__(self, ranks: bytes, max_words: int = 300_000):
        import regex

        self.ranks = parse_ranks(ranks)
        self.transducer = Transducer(self.ranks)
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.max_words = max_words

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        pieces = [[p.encode("utf-8", "surrogatepass") for p in self.pieces.findall(w)] for w in words]
        ranks, transducer = self.ranks, self.transducer
        together = [p for own in pieces for p in own if len(p) <= LONG and p not in ranks]
        if len(together) < FEW:
            together = []
        ids, counts = transducer.ids_of_all(together)
        stops, ids = np.cumsum(4 * counts).tolist(), ids.tobytes()
        found = dict(zip(together, (ids[i:j] for i, j in zip([0, *stops], stops))))
        for word, own in zip(words, pieces):
            self.known[word] = b"".join([found.get(p) or np.array(transducer.ids(p), np.int32).tobytes() for p in own])

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text (int32); null is empty."""
        if len(self.known) > self.max_words:
            self.older, self.known = self.known, {}
        words = [WORDS.findall(text or "") for text in texts]
        found = [list(map(self.known.get, own)) for own in words]
        new = {w for own, ids in zip(words, found) if None in ids for w, i in zip(own, ids) if i is None}
        again = {w: ids for w in new if (ids := self.older.get(w)) is not None}
        self.known |= again
        self._learn([w for w in new if w not in again])
        return [np.frombuffer(b"".join([i or self.known[w] for w, i in zip(own, ids)] if None in ids else ids), np.int32) for own, ids in zip(words, found)]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all([text])[0]


#: How many bytes follow a character's first one, and the range of the second; all further ones are 80 to BF.
FOLLOW = (
    {b: (1, 0x80, 0xBF) for b in range(0xC2, 0xE0)}
    | {b: (2, 0x80, 0xBF) for b in range(0xE0, 0xF0)}
    | {b: (3, 0x80, 0xBF) for b in range(0xF0, 0xF5)}
    | {0xE0: (2, 0xA0, 0xBF), 0xED: (2, 0x80, 0x9F), 0xF0: (3, 0x90, 0xBF), 0xF4: (3, 0x80, 0x8F)}
)


class StreamDecoder:
    """Text from ids as they come in.

    The machine's state is the bytes of the character it is in.  A byte that cannot
    follow them, or begin a character, comes out as a lone surrogate (Python's ``surrogateescape``), so no byte is lost.
    """

    def __init__(self, vocabulary: dict[int, bytes]):
        self.vocabulary = vocabulary
        self.steps: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}
        self.state = b""

    @staticmethod
    def _read(state: bytes, data: bytes) -> tuple[bytes, bytes]:
        """(bytes that are complete, new state)"""
        done = b""
        for byte in data:
            if state:
                more, low, high = FOLLOW[state[0]]
                if len(state) > 1:
                    low, high = 0x80, 0xBF
                if low <= byte <= high:
                    state += bytes([byte])
                    if len(state) > more:
                        done, state = done + state, b""
                    continue
                done, state = done + state, b""
            if byte in FOLLOW:
                state = bytes([byte])
            else:
                done += bytes([byte])
        return done, state

    def feed(self, ids: Iterable[int]) -> str:
        """The characters that these ids complete."""
        state, out = self.state, []
        steps = self.steps[state]
        for token in ids:
            step = steps.get(token)
            if step is None:
                done, after = self._read(state, self.vocabulary[token])
                step = steps[token] = (done.decode("utf-8", "surrogateescape"), after)
            out.append(step[0])
            if step[1] is not state:
                state = step[1]
                steps = self.steps.setdefault(state, {})
        self.state = state
        return "".join(out)

    def finish(self) -> str:
        """What is left of an unfinished character; the next text begins afresh."""
        rest, self.state = self.state, b""
        return rest.decode("utf-8", "surrogateescape")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> ByteEncoder:
    """The worker's encoder for these ranks; it lives as long as the worker."""
    return ByteEncoder(ranks)


@lru_cache(maxsize=1)
def decoder(ranks: bytes) -> StreamDecoder:
    return StreamDecoder({rank: token for token, rank in parse_ranks(ranks).items()})


def _decoded(ids: np.ndarray | None, ranks: bytes) -> bytes:
    machine = decoder(ranks)
    return (machine.feed([] if ids is None else ids.tolist()) + machine.finish()).encode("utf-8", "surrogateescape")


def encode_texts(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text, without special tokens.

    With ``decode``, the bytes that the ids turn back into are returned as well (``decoded``).
    Null and empty texts have no ids.  Repeated rows stay; other columns are not returned.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum()
            for _, some in batch.groupby(sizes // PORTION, sort=False):
                out = pd.DataFrame({"doc_id": some["doc_id"], "ids": encoder(ranks).encode_all(some["text"])})
                yield out.assign(decoded=[_decoded(i, ranks) for i in out["ids"]]) if decode else out

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decode
    return rows.mapInPandas(encode, schema)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null and empty lists give none, an unknown id raises an error."""
    ranks = read_ranks(ranks_path)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_decoded(i, ranks) for i in batch])

    return F.pandas_udf(decode, "binary")(ids)
