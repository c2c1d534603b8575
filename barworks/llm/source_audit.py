"""How far the sources of a language differ in their words.

Terms that occur in enough documents of a language are its vocabulary.  It becomes an automaton that
numbers the terms in byte order; all texts are read through it to count each source's
terms.  From the counts come smoothed shares, a divergence for each pair
of sources, and the terms that a source uses most above its language's average.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barworks.llm.automaton import Automaton
from barworks.llm.staging import staged

#: Terms are runs of letters and non-ASCII characters, A-Z as a-z; all other bytes part them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Terms in one automaton, bytes of automata that workers get at a time, table cells that one task compares.
BLOCK, SHIPPED, CELLS = 1_000_000, 128 << 20, 4_000_000
WHOLE = 1_000_000_000


def _letters(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Terms of each language with the number of documents of these rows that have them."""
    seen: dict[str, Counter] = {}

    def rows() -> Iterator[pd.DataFrame]:
        found = ((lang, term.decode("utf-8", "surrogatepass"), n) for lang, terms in seen.items() for term, n in terms.items())
        while some := list(islice(found, 20_000)):
            yield pd.DataFrame(some, columns=["lang", "term", "documents"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            seen.setdefault(lang, Counter()).update(set(_letters(text).split()))
            if sum(map(len, seen.values())) > 400_000:
                yield from rows()
    yield from rows()


def vocabulary(docs: DataFrame, least: int) -> DataFrame:
    """The terms (``lang``, ``term``, ``place`` in the language's byte order from 0) that ``least`` documents of a language have."""
    terms = docs.select("lang", "text").mapInPandas(_document_counts, "lang string, term string, documents long")
    kept = staged(terms.groupBy("lang", "term").agg(F.sum("documents").alias("n")).filter(F.col("n") >= least).select("lang", "term"), "terms")
    # sorted in ranges; a term's number in its range and the sizes of the ranges before give its place
    ranges = 1 + kept.count() // BLOCK
    ordered = kept.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
    ordered = staged(ordered.withColumn("row", F.monotonically_increasing_id()), "sorted-terms")
    part = F.shiftright("row", 33)
    sizes = ordered.groupBy("lang", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(W.partitionBy("lang").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    sizes = sizes.select(F.col("lang").alias("in"), "part", "first", F.coalesce(before, F.lit(0)).alias("before"))
    placed = ordered.join(sizes, (F.col("lang") == F.col("in")) & (part == F.col("part")))
    return staged(placed.select("lang", "term", (F.col("before") + F.col("row") - F.col("first")).alias("place")), "vocabulary")


def _automata(terms: DataFrame) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        automaton = Automaton.build(t.encode("utf-8", "surrogatepass") for t in rows["term"])
        return pd.DataFrame([(rows["lang"].iloc[0], rows["place"].iloc[0], automaton.dump())], columns=["lang", "first", "automaton"])

    blocks = terms.groupBy("lang", F.expr(f"place div {BLOCK}"))
    return staged(blocks.applyInPandas(build, "lang string, first long, automaton binary"), "automata")


def _counter(shipped):
    """Counts of the shipped automata's terms by language and source."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = [(lang, first, Automaton.load(data)) for lang, first, data in shipped.value]
        for batch in batches:
            for lang, docs in batch.groupby("lang"):
                here = [(first, a) for name, first, a in automata if name == lang]
                names, source = np.unique(docs["source"].to_numpy(object), return_inverse=True)
                for part in _portions(docs["text"]) if here else ():
                    texts = [b" " + _letters(t) for t in docs["text"].iloc[part]]
                    data = np.frombuffer(b"".join(texts) + b" ", np.uint8)
                    edges = np.flatnonzero(np.diff(data != 32, prepend=False))
                    start, stop = edges[::2], edges[1::2]
                    of_text = np.repeat(source[part], np.diff(np.searchsorted(start, np.cumsum([0, *map(len, texts)]))))
                    for first, automaton in here:
                        place = automaton.places(data, start, stop)
                        known = place >= 0
                        found, n = np.unique(of_text[known] << 40 | place[known], return_counts=True)
                        yield pd.DataFrame({"lang": lang, "source": names[found >> 40], "place": (found & (2**40 - 1)) + first, "n": n})

    return count


def _portions(texts: Iterable[str], size: int = 2 << 20) -> Iterator[slice]:
    """Slices of about ``size`` characters; looking up a portion's terms takes some 15 times its size in memory."""
    texts = list(texts)
    begin, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source has each term: ``lang``, ``source``, ``place``, ``n``; pairs that never occur are left out.

    The automata travel in groups of about SHIPPED bytes, and each group is one pass over the texts.
    """
    spark = docs.sparkSession
    schema = "lang string, source string, place long, n long"
    counted, group, size = spark.createDataFrame([], schema), [], 0
    automata = _automata(terms)
    left = automata.count()
    for row in automata.toLocalIterator():
        group.append(tuple(row))
        size, left = size + len(row.automaton), left - 1
        if size >= SHIPPED or not left:
            read = docs.select("lang", "source", "text").mapInPandas(_counter(spark.sparkContext.broadcast(group)), schema)
            counted = counted.union(staged(read.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "counts"))
            group, size = [], 0
    return counted


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares in parts of WHOLE, rounded down, plus one."""
    if counts.max(initial=0) > 2**63 // WHOLE - 2:
        counts = counts.astype(object)  # whole numbers of any size
    return (1 + WHOLE * (counts + 2) // (total + 2 * terms)).astype(np.int64)


def _comparer(shipped, top: int):
    """For a block of a language's terms: divergence of each pair of sources, and each source's most typical terms."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lang = rows["lang"].iloc[0]
        sources, totals, terms, width = shipped.value[lang]
        first = int(rows["place"].iloc[0]) // width * width
        counts = np.zeros((len(sources), min(width, terms - first)), np.int64)
        counts[np.searchsorted(sources, rows["source"].to_numpy(object)), rows["place"].to_numpy() - first] = rows["n"]
        own = shares(counts, totals[:, None], terms)
        average = shares(counts.sum(axis=0), totals.sum(), terms)
        out = []
        for i, p in enumerate(own):
            apart = ((p - own[i + 1 :]) ** 2 // (p + own[i + 1 :])).sum(axis=1)
            out.append(pd.DataFrame({"source": sources[i], "other": sources[i + 1 :], "place": None, "value": apart}))
            more = np.flatnonzero((counts[i] > 0) & (p > average))
            value = (p[more] - average[more]) ** 2 // (p[more] + average[more])
            best = np.lexsort((more, -value))[:top]
            out.append(pd.DataFrame({"source": sources[i], "other": None, "place": more[best] + first, "value": value[best]}))
        return pd.concat([o for o in out if len(o)]).assign(lang=lang)[["lang", "source", "other", "place", "value"]]

    return compare


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 10, top: int = 10) -> DataFrame:
    """Per language and source, its divergence from each other source and the ``top`` terms that set it apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  In part ``pair``, ``item`` is another source; in part
    ``term``, a term that the source uses more than its language does.  Greater values come first, ties in byte
    order of the item.  The vocabulary of a language are the terms that ``least`` of its documents have; without one, all
    pairs have the value 0.  Null texts, languages and sources count as ''.  Repeated rows are documents of their own.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    terms = vocabulary(docs, least)
    counts = staged(term_counts(docs, terms), "term-counts")
    groups = staged(docs.select("lang", "source").distinct(), "sources")
    # one row per source; the result has one for each pair of them
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").fillna(0, "n").toPandas()
    sizes = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    known = {}
    for name, rows in totals.groupby("lang"):
        rows = rows.sort_values("source")
        known[name] = (rows["source"].to_numpy(object), rows["n"].to_numpy(np.int64), sizes.get(name, 0), max(1, CELLS // len(rows)))
    width = F.create_map(*[F.lit(x) for name, k in known.items() for x in (name, k[3])] or [F.lit(""), F.lit(1)])[F.col("lang")]
    blocks = counts.withColumn("width", width).groupBy("lang", F.expr("place div width"))
    compare = _comparer(docs.sparkSession.sparkContext.broadcast(known), top)
    compared = staged(blocks.applyInPandas(compare, "lang string, source string, other string, place long, value long"), "compared")

    apart = compared.filter("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    apart = apart.union(apart.select("lang", "other", "source", "value"))
    pairs = groups.join(groups.withColumnRenamed("source", "other"), "lang").filter("source <> other")
    pairs = pairs.join(apart, ["lang", "source", "other"], "left").fillna(0, "value").withColumnRenamed("other", "item")
    of_source = W.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))
    best = compared.filter("place is not null").withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "place")))
    best = best.filter(F.col("rank") <= top).join(terms, ["lang", "place"]).withColumnRenamed("term", "item")
    return pairs.withColumn("part", F.lit("pair")).unionByName(best.drop("place", "other").withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )


# Reference SQL (DuckDB, ``documents`` as a view) ----------------------------

SOURCE_AUDIT_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT d, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
counted AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, sum(coalesce(c.n, 0)) OVER (PARTITION BY s.lang, s.source) AS total,
    count(*) OVER (PARTITION BY s.lang, s.source) AS v
  FROM sources s JOIN kept k USING (lang) LEFT JOIN counted c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
shares AS (SELECT *, 1 + (1000000000 * (n + 2)::HUGEINT) // (total + 2 * v)::HUGEINT AS p FROM cells),
whole AS (
  SELECT lang, term, 1 + (1000000000 * (sum(n) + 2)::HUGEINT) // (sum(total) + 2 * any_value(v))::HUGEINT AS q FROM cells GROUP BY lang, term),
apart AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
