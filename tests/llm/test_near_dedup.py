import re

import numpy as np

from barworks.llm.components import connected_components
from barworks.llm.near_dedup import keep_one_of_each, near_duplicates
from barworks.llm.sketches import shingles, sketch


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute(docs, size, percent):
    sets = [shingle_set(t, size) for _, t in docs]
    root = list(range(len(docs)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (d, _) in enumerate(docs):
        low[find(i)] = min(d, low.get(find(i), d))
    return {d: (len(sets[i]), low[find(i)], d == low[find(i)]) for i, (d, _) in enumerate(docs)}


def made_up(rng, n):
    """Groups of edited copies around the similarity limit, with short and odd texts."""
    docs = []
    for _ in range(n):
        base = [f"w{x}" for x in rng.integers(0, 5000, int(rng.integers(1, 200)))]
        for _ in range(int(rng.integers(1, 9))):
            text = list(base)
            for k in rng.integers(0, len(base), int(rng.integers(0, 1 + len(base) // 25 + 1))):
                text[k] = f"W{rng.integers(0, 5000)}"
            docs.append(" ".join(text))
    docs += [None, "", " \n", "A", "a", "a b", "A\tB", "\x1c", "é x " * 9, "É x " * 9, "z " * 60_000]
    return [(int(i), t) for i, t in zip(rng.permutation(len(docs)), docs)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    docs = made_up(np.random.default_rng(3), 70)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, band int")
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(frame, size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(docs, size, percent)
        assert len(got) == len(docs)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "x"), (2, text.upper(), "y"), (5, None, "n"), (6, None, "n"), (7, "other", "z"), (7, "other", "z"), (None, text, "q"), (None, "alone here", "r")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    assert sorted(map(tuple, keep_one_of_each(frame).collect()), key=str) == sorted([r for r in rows if r[0] != 3], key=str)
    assert {(r.component_id, r.kept) for r in near_duplicates(frame).filter("doc_id is null").collect()} == {(2, False), (None, True)}
    assert near_duplicates(frame.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (300, 299), (299, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 9)}, 300: 299}


def test_sketches_estimate_similarity_for_small_and_large_sets():
    rng = np.random.default_rng(0)
    for n in (1, 3, 20, 400, 9000):
        items = rng.integers(0, 2**63, n + n // 4, dtype=np.uint64)
        a, b = sketch(np.sort(items[:n]), 1024), sketch(np.sort(items[n // 4 :]), 1024)
        assert abs((a == b).mean() - (n - n // 4) / len(items)) < 0.08
    assert len(shingles("a b", 5)) == 1 and len(shingles(None, 5)) == 0
