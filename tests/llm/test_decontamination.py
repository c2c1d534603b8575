import re

import numpy as np
import pytest

from barworks.llm.decontamination import benchmark_hits, remove_contaminated, with_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, size):
    words = WORD.findall(low(text))
    hit, found = set(), set()
    for item, said in items:
        w = WORD.findall(low(said))
        for i in range(max(1, len(w) - size + 1)) if w else ():
            part = w[i : i + size]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_word_by_word_search(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["a", "B", "é", "x1", "Über", "zz"]
    text = lambda n: "".join(str(w) + str(rng.choice([" ", "-", ".\n", "_ "])) for w in rng.choice(vocabulary, n))
    items = [(i, text(int(rng.integers(1, 9)))) for i in range(12)] + [(3, "a b a b"), (50, None), (51, "..."), (52, "")]
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(60)] + [(60, None), (61, ""), (62, "a b " * 30_000), (62, "a")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = frame.select("doc_id", "text", benchmark_hits(frame.text, bench, window=4).alias("h")).collect()
    in_parts = with_hits(frame, bench, hits="h", window=4, part_bytes=60).collect()
    assert sorted(map(str, in_parts)) == sorted(map(str, got))
    assert len(got) == len(docs)
    for r in got:
        if len(r.text or "") < 1000:
            assert (r.h.n_words, r.h.n_hit, r.h["items"]) == brute(r.text, items, 4)
            covered = " ".join((r.text or "")[s.start : s.stop] for s in r.h.spans)
            assert len(WORD.findall(low(covered))) == r.h.n_hit


def test_clean_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "one two three", 7), (2, "ONE, two!", 8), (None, None, 9)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame([("q", "one two THREE")], "item_id string, text string")
    assert sorted(remove_contaminated(docs, bench).collect(), key=str) == sorted(docs.filter("hits > 7").collect(), key=str)
    assert remove_contaminated(docs, bench.limit(0)).count() == 3
    with pytest.raises(ValueError):
        benchmark_hits(docs.text, bench, max_benchmark_bytes=3)
    assert remove_contaminated(docs, bench, part_bytes=9).count() == 2
