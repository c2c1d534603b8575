import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barworks.llm.hashing import mixed, word_hashes
from barworks.llm.language_model import BEGIN, END, CountFilter, Totals, _gather, _scorer, _total, build_filter, false_count, score_texts, token_logs


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def test_scores_follow_exact_counts_and_learn_word_order(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(200)]

    def chain(n):  # each word has two likely followers
        at, out = int(rng.integers(200)), []
        for _ in range(n):
            out.append(words[at])
            at = (at * 7 + int(rng.integers(2))) % 200
        return " ".join(out)

    docs = [(i, chain(int(rng.integers(1, 200))), i % 10 != 0) for i in range(400)]
    docs += [(900, None, False), (901, "", True), (902, "NEW É\x1cx w1\n", False), (903, "w1 " * 50_000, None), (901, "", True), (None, "w2", True)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, train boolean")
    got = score_texts(frame, F.col("train"), part_bytes=50_000).collect()
    seen = Counter(t for _, x, train in docs if train for t in tokens(x))
    n, v = sum(seen.values()), len(seen)
    want = {}
    for i, x, train in docs:
        t = tokens(x)
        want[i] = (bool(train), len(t), sum(seen[w] > 0 for w in t), n, sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t))
    assert len(got) == len(docs)
    for r in got:
        assert (r.train, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-9)
    held = [r for r in got if not r.train and r.doc_id < 900]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert score_texts(frame.limit(0), F.col("train")).count() == 0
    assert {r.n_known for r in score_texts(frame, F.lit(False)).collect()} == {0}


def test_filter_gives_counts_back():
    rng = np.random.default_rng(0)
    grams = np.unique(rng.integers(0, 2**63, 60_000, dtype=np.uint64) * np.uint64(2))
    counts = rng.geometric(0.3, len(grams)) ** 3
    bits = build_filter(grams, counts)
    got = CountFilter([bits]).counts(np.concatenate([grams, grams + np.uint64(1)]))
    near = got[: len(grams)]
    assert (near > counts / 1.1001).all() and (near > counts * 1.1001).mean() < 0.03
    assert near.sum() == pytest.approx(counts.sum(), rel=0.02)
    assert (got[len(grams) :] > 0).mean() < 0.001 and false_count(bits) < 0.001


def test_probabilities_of_all_next_words_add_up_to_one():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.2, 400) % 30_000) for _ in range(500)]
    words, pairs = Counter(), Counter()
    for text in texts:
        t = [BEGIN, *word_hashes(text), END]
        words.update(t)
        pairs.update(zip(t, t[1:]))
    grams = np.concatenate([mixed(np.array(list(words), np.uint64)), [mixed(mixed(np.array([a])) + b)[0] for a, b in pairs]])
    bits = build_filter(grams, np.array([*words.values(), *pairs.values()]))
    vocabulary = np.array([w for w in words if w != BEGIN] + [12345], np.uint64)  # with one unknown word
    totals = Totals(sum(words.values()) - words[BEGIN], len(vocabulary) - 1, (len(vocabulary) - 1) * false_count(bits))
    ranked = [w for w, _ in words.most_common() if w not in (BEGIN, END)]
    for context in (*ranked[:20], *ranked[500:520], *ranked[-20:], np.uint64(999)):
        tokens = np.stack([np.full(len(vocabulary), context, np.uint64), vocabulary], axis=1).ravel()
        logs = token_logs(tokens, np.full(len(vocabulary), 2), CountFilter([bits]).counts, totals)
        assert (10 ** logs[1::2]).sum() == pytest.approx(1, abs=0.12)


def test_scores_equal_smoothed_pair_probabilities(spark):
    rng = np.random.default_rng(8)
    docs = [(i, " ".join(f"w{x}" for x in rng.integers(0, 60, int(rng.integers(0, 30)))), i % 4 != 0) for i in range(60)]
    words, pairs = Counter(), Counter()
    for _, text, train in docs:
        if train:
            t = ["begin", *tokens(text)]
            words.update(t)
            pairs.update(zip(t, t[1:]))
    n, v = sum(words.values()) - words["begin"], len(words) - 1
    frame = spark.createDataFrame(docs, "doc_id long, text string, train boolean")
    off = []
    for r in score_texts(frame, F.col("train")).collect():
        t = ["begin", *tokens(docs[r.doc_id][1])]
        want = sum(math.log10((pairs[a, b] + 50 * (words[b] + 0.1) / (n + 0.1 * (v + 1))) / (words[a] + 50)) for a, b in zip(t, t[1:]))
        off.append(abs(r.score - want))
    # a hundredth of the pairs may be read as one step too frequent
    assert max(off) < 0.6 and np.mean(off) < 0.05 and np.median(off) < 0.02


def test_scores_do_not_depend_on_where_the_filter_lies(spark):
    rng = np.random.default_rng(7)
    docs = [(i, " ".join(f"w{x}" for x in rng.zipf(1.3, int(rng.integers(0, 300))) % 5000), i % 5 != 0) for i in range(300)]
    frame = spark.createDataFrame([*docs, (300, None, False), (301, "unseen words", False)], "doc_id long, text string, train boolean")
    copied, sent = (
        {r.doc_id: r for r in score_texts(frame, F.col("train"), part_bytes=50_000, max_filter_bytes=most).collect()} for most in (1 << 30, 1000)
    )
    assert len(copied) == len(sent) == 302
    for i, r in copied.items():
        assert sent[i].asDict() == pytest.approx(r.asDict(), rel=1e-9)


def test_pairs_that_repeat_across_batches_are_sent_once():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, 1000)) for _ in range(900)]  # more than four batches
    sent = pd.concat(_gather(3)(iter([pd.DataFrame({"text": texts})])))
    grams, counts = _total(sent)
    assert counts.sum() == 2 * 900 * 1001 + 900  # words and pairs with each text's end, and the beginnings
    assert sum(len(g) for g in sent["grams"]) == 8 * len(grams)


def test_words_that_repeat_across_batches_are_asked_for_once():
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, 1000)) for _ in range(500)]  # more than two scoring batches
    rows = pd.DataFrame({"id": range(500), "train": [i % 2 == 0 for i in range(500)], "text": texts})
    grams = np.unique(np.concatenate([mixed(np.append(word_hashes(t), END)) for t in texts]))
    model = SimpleNamespace(value=(CountFilter([build_filter(grams, np.ones(len(grams)))]), Totals(1000, 301, 0.0)))
    scored = list(_scorer(model, 3)(iter([rows])))
    asked = pd.concat([s for s in scored if (s["part"] >= 0).all()])
    assert sum(len(a) for a in asked["a"]) == 8 * len(grams)
    texts_of = lambda frames: pd.concat([s[["id", "score"]] for s in frames if (s["part"] < 0).all()])
    found = texts_of(scored)
    alone = texts_of(s for i in (3, 499) for s in _scorer(model, 3)(iter([rows[i : i + 1]])))
    assert found["id"].tolist() == list(range(500))
    assert found.set_index("id")["score"][[3, 499]].tolist() == pytest.approx(alone["score"].tolist())
