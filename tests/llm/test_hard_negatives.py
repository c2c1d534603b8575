import time
from types import SimpleNamespace

import numpy as np
import pandas as pd

from barworks.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def by_hand(rows, is_anchor, k=5, n=3):
    ok = [(i, np.floor(256 * np.array(v, float)).astype(int), l) for i, v, l in rows if None not in (i, v, l) and np.isfinite(np.array(v, float)).all()]
    out = []
    for i, v, label in (r for r in ok if is_anchor(r[0])):
        scored = sorted((-int(v[: len(w)] @ w[: len(v)]), j, l) for j, w, l in ok if j != i)
        for p, j, _ in [r for r in scored if r[2] == label][:k]:
            fits = [r for r in scored if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:n]
            out += [(i, j, rank, m, -p, -s) for rank, (s, m, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    df = spark.createDataFrame([(i, v, l, "x") for i, v, l in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in H.mine_hard_negatives(df, df["vec_id"] % every == 0, **options).collect())


def test_intervals_hold_the_inner_product():
    rng = np.random.default_rng(5)
    for scale in (0.1, 30.0):
        x, y = (np.floor(256 * scale * rng.normal(size=(n, 128))) for n in (40, 300))
        y[:30] = x[:30]
        y[30] = 0
        turn = H.rotation(128)
        low, high = H.Probes(x, turn).bounds(H.Codes(y, turn))
        exact = x @ y.T
        assert (low <= exact).all() and (exact <= high).all()
        assert (high - low).mean() < 2 * np.mean(np.linalg.norm(x, axis=1)) * np.mean(np.linalg.norm(y, axis=1))


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 70))
    rows = [(i, (centres[i % 4] + rng.normal(size=70) * 0.8).astype(np.float32).tolist(), int(rng.integers(0, 4)) if i % 3 else i % 4) for i in range(600)]
    want = by_hand(rows, lambda i: i % 10 == 0)
    assert len(want) > 300 and mined(spark, rows, 10) == want
    assert mined(spark, rows, 10, group=25) == want  # several passes


def test_odd_rows_ties_and_empty_tables(spark):
    nan = float("nan")
    rows = [
        (0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [1.0], 2), (4, [1.0, 0.0], 2), (5, [0.0, 1.0], 2), (6, [0.5, 1.0], 3), (7, [], 3),
        (8, None, 1), (9, [nan, 1.0], 1), (10, [1.0, 2.0], None), (None, [1.0, 1.0], 1), (12, [float("inf"), 0.0], 2), (20, [-1.0, -1.0], 5), (21, [1.0, 1.0], 5),
    ]
    assert mined(spark, rows, 10) == by_hand(rows, lambda i: i % 10 == 0)
    assert mined(spark, [(8, None, 1)], 1) == [] and mined(spark, [], 1) == []
    assert mined(spark, [(0, [1.0], 1), (0, [1.0], 1), (1, [0.9], 2)], 2) == []  # repeats of an id are no match for it


def test_search_takes_less_time_than_all_integer_products():
    rng = np.random.default_rng(8)
    x = np.floor(256 * rng.normal(size=(10_000, 128)) / 11).astype(np.int32)
    rows = pd.DataFrame({"id": np.arange(len(x)), "label": np.arange(len(x)) % 10, "vector": [v.tobytes() for v in x]})
    searches = pd.DataFrame({"anchor": np.arange(500), "low": -(2**62), "high": 2**62})
    search = H._searcher(SimpleNamespace(value=(rows[:500], searches)), 128, True, 3)
    start = time.thread_time()
    found = pd.concat(search(iter([rows]))).sort_values(["search", "score"], ascending=[True, False])
    took = time.thread_time() - start
    start = time.thread_time()
    score = x[:500].astype(np.int64) @ x.astype(np.int64).T
    assert took < time.thread_time() - start
    score[(rows["label"].to_numpy()[:500, None] != rows["label"].to_numpy()) | (np.arange(500)[:, None] == np.arange(len(x)))] = -(2**62)
    assert (found["score"].to_numpy().reshape(-1, 3) == -np.sort(-score, axis=1)[:, :3]).all()


def test_products_beyond_the_precision_of_floats_are_exact():
    x = np.array([[2.0**24 - 1] * 128, [1.0] * 128])
    assert H.inner_products(x, x).tolist() == [[128 * (2**24 - 1) ** 2, 128 * (2**24 - 1)], [128 * (2**24 - 1), 128]]
