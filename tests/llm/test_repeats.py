import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barworks.llm.repeats import without_repeats
from barworks.llm.suffix_sort import sort_suffixes
from barworks.llm.hashing import prefix_hashes


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for j in range(len(d) - length + 1):
            seen.setdefault(d[j : j + length], []).append((i, j))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, j in places:
                gone[i][j : j + length] = True
    out = []
    for d, g in zip(data, gone):
        out.append((bytes(b for b, x in zip(d, g) if not x), int((np.diff(np.concatenate([[0], g.astype(int)])) == 1).sum())))
    return out


def test_result_equals_a_table_of_all_strings(spark):
    rng = np.random.default_rng(11)
    letters = np.array(list("abcdé  "))
    text = lambda n: "".join(rng.choice(letters, n))
    shared = [text(int(n)) for n in rng.integers(90, 700, 12)]
    texts = ["".join([text(int(rng.integers(0, 200))), *[s + text(int(rng.integers(0, 30))) for s in rng.choice(shared, 3)]]) for _ in range(60)]
    edited = []
    for t in texts[:25]:
        t = list(t)
        for k in rng.integers(0, len(t), 4):
            t[k] = "X"
        edited.append("".join(t))
    texts += edited + texts[:5] + [None, "", "short", "ab" * 400, "z" * 250, "z" * 200, shared[0][:199], text(199) + "é", "De De " * 60 + text(50)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, doc string")
    for length, busy in ((200, 1000), (200, 1), (121, 1)):
        got = {r.doc_id: (bytes(r.cleaned.kept), r.cleaned.n_spans) for r in without_repeats(frame, length=length, busy=busy).collect()}
        want = brute(texts, length)
        assert [got[i] for i in range(len(texts))] == want
    assert without_repeats(frame.limit(0)).count() == 0


@given(st.lists(st.integers(0, 1), min_size=20, max_size=60), st.lists(st.integers(0, 3), min_size=1, max_size=40), st.data())
@settings(max_examples=80, deadline=None)
def test_suffixes_sort_like_strings(data, group, draw):
    data, group = np.array(data, np.uint8), np.sort(group)
    starts = np.array([draw.draw(st.integers(0, len(data) - 9)) for _ in group])
    order = sort_suffixes(data, prefix_hashes(data), starts, group, 9)
    want = sorted(range(len(group)), key=lambda i: (group[i], bytes(data[starts[i] : starts[i] + 9]), i))
    assert order.tolist() == want
