import os
import tracemalloc
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barworks.llm import queries, source_audit
from barworks.llm.automaton import Automaton


@given(st.sets(st.binary(min_size=1, max_size=6), max_size=60), st.lists(st.binary(min_size=1, max_size=6), max_size=20))
@settings(max_examples=150, deadline=None)
def test_places_are_those_in_byte_order(terms, others):
    ordered = sorted(terms)
    automaton = Automaton.load(Automaton.build(ordered).dump())
    asked = [*ordered, *others]
    ends = np.cumsum([0, *map(len, asked)])
    got = automaton.places(np.frombuffer(b"".join(asked), np.uint8), ends[:-1], ends[1:])
    assert got.tolist() == [ordered.index(t) if t in terms else -1 for t in asked]


def test_endings_are_shared():
    assert len(Automaton.build(sorted(a + b"endings" for a in (b"a", b"b", b"cc", b"cd"))).final) == 10


def by_sql(table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM {table}")
    return sorted(con.execute(source_audit.SOURCE_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in queries.source_divergence(spark, folder).collect())
    assert got == by_sql(f"'{folder}/documents.parquet'")


def test_odd_rows_small_blocks_and_empty_tables(spark, tmp_path, monkeypatch):
    rows = [("Éa b-c2d A_a" * (1 + i % 3), None if i % 5 == 0 else "x", ("s", "t", None)[i % 3], i, "p") for i in range(40)]
    rows += [(None, "x", "s", 1, "p"), ("", "y", "s", 1, "p"), ("rare", "y", "t", 1, "p"), ("b " * 200_000, "x", "t", 1, "p")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int, term string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/d")
    want = by_sql(f"'{tmp_path}/d/*.parquet'")
    for name, value in (("BLOCK", 1_000_000), ("BLOCK", 2), ("SHIPPED", 1), ("CELLS", 4)):
        monkeypatch.setattr(source_audit, name, value)
        assert sorted(tuple(r) for r in source_audit.audit_sources(docs).collect()) == want
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_stay_exact():
    n = 10**13 + 7
    assert source_audit.shares(np.array([n]), np.array([3 * n]), 5).tolist() == [1 + 10**9 * (n + 2) // (3 * n + 10)]


def test_counting_takes_little_memory_however_long_the_texts():
    word = [bytes(97 + (i // 26**k) % 26 for k in range(3)).decode() for i in range(2000)]
    texts = [" ".join(word[(i * 7 + j) % 2000] for j in range(100_000)) for i in range(40)]
    terms = Automaton.build(sorted(w.encode() for w in word))
    shipped = SimpleNamespace(value=[("en", 0, terms.dump())])
    batch = pd.DataFrame({"lang": "en", "source": "web", "text": texts})
    tracemalloc.start()
    try:
        counted = sum(int(part["n"].sum()) for part in source_audit._counter(shipped)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 4_000_000
    assert peak < 100_000_000
