import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barworks.llm import packing


@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 3)), max_size=4, unique_by=lambda x: x[0]), st.integers(0, 30))
@settings(max_examples=150, deadline=None)
def test_fullest_combination_is_the_best_there_is(lengths, room):
    best = max(s for k in itertools.product(*[range(c + 1) for _, c in lengths]) if (s := sum(n * x for (n, _), x in zip(lengths, k))) <= room)
    chosen = packing.fullest(lengths, room)
    assert sum(n * c for n, c in chosen.items()) == best
    assert all(c <= dict(lengths)[n] for n, c in chosen.items())


def check(rows, size):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(by)


def test_sequences_are_gapless_and_full(spark):
    rng = np.random.default_rng(1)
    lengths = [int(x) for x in np.minimum(rng.geometric(0.02, 3000), 256)] + [7] * 1500
    rows = packing.pack(spark.createDataFrame([(i % 2900, n, "x") for i, n in enumerate(lengths)], "id int, length int, first string"), 256).collect()
    assert sorted((r.id, r.length) for r in rows) == sorted((i % 2900, n) for i, n in enumerate(lengths))
    assert check(rows, 256) <= -(-sum(lengths) // 256) + 1
    empty = spark.createDataFrame([], "length int")
    assert packing.pack(empty, 9).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(10,)], "length int"), 9)


def test_documents_are_cut_only_beyond_a_sequence(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "Hello, it's Größe <|endoftext|> ΟΔΟΣ.\x1cx y", 2: None, 3: "", 4: "zu  \n\t" * 100, 5: "a b 12", 6: "reed*** ́ é"}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, piece int")
    rows = packing.pack_documents(docs, path, size=40, with_ids=True).collect()
    check(rows, 40)
    for i, t in texts.items():
        ids = [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids and [r.start for r in own] == list(range(0, len(ids), 40))
        assert own[0].ids_crc32 == zlib.crc32(np.array(ids[:40], "<u4").tobytes())
