import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barworks.llm import range_coder, token_files


@given(st.lists(st.one_of(st.integers(0, 65535), st.integers(0, 3)), max_size=3000), st.integers(1, 9))
@settings(max_examples=12, deadline=None)
def test_ids_survive_coding(ids, times):
    ids = np.array(ids * times, np.uint32)
    assert (range_coder.expand(range_coder.compress(ids), len(ids)) == ids).all()


def test_damage_is_noticed():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000).astype(np.uint32)
    blocks = range_coder.compress(ids)
    assert len(blocks) == 3 and (range_coder.expand(blocks[1:2], 9) == ids[2048:2057]).all()
    blocks[1] = blocks[1][:90] + bytes([blocks[1][90] ^ 1]) + blocks[1][91:]
    with pytest.raises(ValueError):
        range_coder.expand(blocks, len(ids))
    with pytest.raises(ValueError):
        range_coder.compress(np.array([65536]))


def test_wrongly_decoded_ids_are_noticed(monkeypatch):
    blocks, decode = range_coder.compress(np.arange(3000, dtype=np.uint32)), range_coder.decode_blocks
    monkeypatch.setattr(range_coder, "decode_blocks", lambda *a: decode(*a) ^ 1)
    with pytest.raises(ValueError):
        range_coder.expand(blocks, 3000)


def test_documents_come_back_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(i * 7 % 50, f"Text {i} of ünï code\n" * (i % 9)) for i in range(50)] + [(60, None), (61, "<|endoftext|>"), (None, "no id"), (7, "again")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id int, text string, start int")
    token_files.write_token_files(frame, f"{scratch}/t", path, files=3)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(i for i, _ in texts if i is not None)]
    tokenizer, start = Tokenizer.from_file(path), 0
    known = {(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in texts}
    assert {(r.doc_id, tuple(r.ids)) for r in rows} == known
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += r.n_tokens
    token_files.write_token_files(frame.limit(0), f"{scratch}/empty", path)
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0
