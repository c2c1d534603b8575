import hashlib
import re
import uuid

import pytest

from barworks.llm.exact_dedup import DigestIndex


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture()
def index(spark, scratch):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{scratch}/index", buckets=4)


ROWS = [(1, "Abc"), (2, "aBC"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 100_000), (8, "İI"), (9, "İi"), (9, "İi"), (None, "n"), (10, " abc")]


def test_largest_id_of_equal_texts_stays(spark, index):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'a' as digest", "1 as keep_id")
    got = sorted((tuple(r) for r in index.add(docs).collect()), key=str)
    groups = {}
    for i, t in ROWS:
        groups.setdefault(low(t), []).append(i)
    want = []
    for i, t in ROWS:
        ids = groups[low(t)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(low(t).encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_index_remembers_earlier_batches(spark, index):
    schema = "doc_id long, text string, digest int"
    first = index.keep_new(spark.createDataFrame([(1, "a", 0), (2, "A", 0), (3, "b", 0), (3, "b", 0)], schema))
    assert sorted(map(tuple, first.collect())) == [(2, "A", 0), (3, "b", 0)]
    second = index.add(spark.createDataFrame([(9, "a", 1), (10, "c", 1)], schema)).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in second) == [(9, 2, False), (10, 10, True)]
    assert index.add(spark.createDataFrame([], schema)).collect() == []
    assert spark.table(index.table).count() == 3


def test_new_rows_meet_the_index_without_shuffling_it(spark, index):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    index.add(docs)
    new = docs.selectExpr("unhex(sha2(text, 256)) as digest").join(spark.table(index.table).hint("merge"), "digest", "left_anti")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
