import numpy as np

from barworks.llm import quality


def sentence(rng, bad):
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(int(rng.integers(5, 60)))]
    return " ".join(w + ("***" if bad else "") for w in words)


def test_held_out_documents_are_told_apart(spark):
    rng = np.random.default_rng(2)
    rows = [(i, sentence(rng, i % 4 == 0), int(i % 4 != 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.1) for i, t, _ in rows] + [(900, None, 0.0), (901, "", 0.0), (None, "x " * 700_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]] + [(3, None), (5, 7), (9999, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs.text, model).alias("s")).collect()}
    assert sum((got[i] >= 0.5) == y for i, _, y in rows[300:]) >= 295
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901] and len(got) == 603
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.filter("doc_id % 4 = 0 and doc_id between 300 and 600").count() <= 5
    assert quality.keep_good(docs.limit(0), quality.fit(docs.limit(0), labels.limit(0))).count() == 0


def test_long_texts_are_worked_through_in_parts():
    text = "word pair *** " * 200_000
    rows = sum(len(r) for r in quality.features(text, 18))
    part = sum(len(r) for r in quality.features("word pair *** ", 18))
    assert abs(rows / 200_000 - part) < 2 and max(len(r) for r in quality.features(text, 18)) < 2 * quality.PART
