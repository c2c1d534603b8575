import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from barworks.llm import byte_bpe, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.encoder(byte_bpe.read_ranks(PATH))


@pytest.fixture(scope="module")
def reference(encoder):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=encoder.ranks, special_tokens={})


def test_ids_equal_the_merge_rule(encoder, reference):
    rng = random.Random(3)
    tokens = sorted(encoder.ranks)
    letters = ["ab", "aeinrst ", " \n\tx\x1c!", "äöüßé", "日本語中", "aA'sSt'd1 2", "العربية ", "   é"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(1, 40))) for a in letters for _ in range(500)]
    texts += [b"".join(rng.choices(tokens, k=rng.randint(1, 5))).decode("utf-8", "ignore") for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 3000 + " " * 700, "\n" * 50 + "x"]
    for text in texts:
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text), text


def test_small_stores_give_the_same_ids(reference):
    small = byte_bpe.ByteEncoder(byte_bpe.read_ranks(PATH), max_words=3)
    small.transducer.max_states = 5
    text = "Several words, and several words again: éclair, naïve words."
    for _ in range(3):
        assert small.encode(text).tolist() == reference.encode_ordinary(text)


def test_many_new_words_are_read_side_by_side(reference):
    fresh = byte_bpe.ByteEncoder(byte_bpe.read_ranks(PATH))
    rng = random.Random(5)
    parts = ["th", "er", "ing", "é", "日本", "ion", "'s", "x", "12", "\u3000", "...", "ÿ", "العر", " ", "\n"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(200)) for _ in range(40)]
    texts += [None, "", "a" * 63 + " " + "b" * 64 + " " + "c" * 65, "few new words"]
    for _ in range(2):
        assert [ids.tolist() for ids in fresh.encode_all(texts)] == [reference.encode_ordinary(t or "") for t in texts]
    assert len(fresh.transducer.states) < 200  # only the longest pieces need states of their own


def test_decoder_gives_out_whole_characters(encoder):
    stream = byte_bpe.StreamDecoder({i: bytes([i]) for i in range(256)})
    assert [stream.feed([b]) for b in "é日".encode()] == ["", "é", "", "", "日"]
    broken = b"\xe6\x97a\xff\xed\xa0\x80\xc3\xc3\xa9\xf0\x9f"  # made-up damaged text
    out = stream.feed(broken) + stream.finish()
    assert out.encode("utf-8", "surrogateescape") == broken and "aé" not in out and out.count("é") == 1
    assert stream.feed(b"ok") == "ok"


def test_round_trip_of_odd_rows(spark, reference):
    texts = [None, "", " ", "a\n\n b", "<|endoftext|>", "x" * 300_000, "twice", "twice"]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = byte_bpe.encode_texts(docs, PATH).withColumn("back", byte_bpe.decode_ids(F.col("ids"), PATH)).collect()
    assert sorted((bytes(r.back).decode(), r.ids) for r in rows) == sorted((t or "", reference.encode_ordinary(t or "")) for t in texts)
    assert byte_bpe.encode_texts(docs.limit(0), PATH).count() == 0


def test_query_matches_the_library(spark, reference):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.doc_id: r for r in queries.byte_tokens(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        ids = reference.encode_ordinary(d.text or "")
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (got[d.doc_id].n_tokens, got[d.doc_id].ids_sha256) == (len(ids), digest)
        assert got[d.doc_id].decoded_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()
