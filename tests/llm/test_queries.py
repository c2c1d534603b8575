"""Jobs over whole input tables, compared with plain Python versions of what they return."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from barworks.llm import queries

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def table(data_root, folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_root}/{folder}/{name}.parquet'").fetchall()


def ids_of(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [np.array([*e.ids, 1], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@FOLDERS
def test_archived_pages(spark, data_root, folder):
    pages = table(data_root, folder, "pages", "page_id, html")
    first = {}
    for page, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    want = Counter()
    for page, html in pages:
        data, response = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page, len(data), digest, *(("response", None) if page == response else ("revisit", response))] += 1
    got = queries.page_archive(spark, f"{data_root}/{folder}")
    rows = Counter(tuple(r) for r in got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    assert rows == want


@FOLDERS
def test_packed_documents(spark, data_root, folder):
    docs = table(data_root, folder, "documents", "doc_id, text")
    want = Counter()
    for (doc, _), ids in zip(docs, ids_of(t for _, t in docs)):
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[doc, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = queries.packed_sequences(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        ends = np.cumsum([n for _, n in own])
        assert [o for o, _ in own] == [0, *ends[:-1]] and ends[-1] <= 4096


@FOLDERS
def test_token_files_of_documents(spark, data_root, folder):
    docs = sorted(table(data_root, folder, "documents", "doc_id, text"), key=lambda d: (d[0] is not None, d[0]))
    want = Counter((doc, len(ids), zlib.crc32(ids.tobytes())) for (doc, _), ids in zip(docs, ids_of(t for _, t in docs)))
    rows = sorted(queries.token_archive(spark, f"{data_root}/{folder}").collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.doc_id for r in rows] == [d for d, _ in docs]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


@FOLDERS
def test_passages_removed_from_documents(spark, data_root, folder):
    docs = [(i, (t or "").encode()) for i, t in table(data_root, folder, "documents", "doc_id, text")]
    seen = Counter(hash(t[i : i + 200]) for _, t in docs for i in range(len(t) - 199))
    want = Counter()
    for doc, text in docs:
        gone = np.zeros(len(text) + 2, int)
        for i in range(len(text) - 199):
            if seen[hash(text[i : i + 200])] > 1:
                gone[i + 1] += 1
                gone[i + 201] -= 1
        gone = np.cumsum(gone)[:-1] > 0  # with a byte before the text that stays
        kept = np.frombuffer(text, np.uint8)[~gone[1:]].tobytes()
        want[doc, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()] += 1
    rows = queries.passages_removed(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == want


@FOLDERS
def test_model_scores_of_documents(spark, data_root, folder):
    docs = table(data_root, folder, "documents", "doc_id, text")
    low = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", low(t)), None] for _, t in docs]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in docs]
    seen = Counter(w for own, out in zip(tokens, held) if not out for w in own)
    total = sum(seen.values())
    want = Counter()
    for (doc, _), own, out in zip(docs, tokens, held):
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        want[doc, out, len(own), sum(seen[w] > 0 for w in own), total, round(base, 4)] += 1
    rows = queries.model_scores(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
