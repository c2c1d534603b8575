"""Near-duplicate documents: similarity sketches, banding, exact verification, connected groups.

Documents with equal shingle sets are one class from the start.  Classes that share
a band of their sketches are candidates.  Large groups of copies would give a
square number of candidate pairs, so most links are found through the central
member of each bucket first; after that only members that are still in different
groups are compared, and only those whose sketches allow a link.  Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.llm.sketches import band_keys, set_key, shingles, sketch
from barworks.llm.staging import staged

#: Sketch coordinates; all give one bit for estimates, the first BANDED give bands of ROWS.
PLACES, BANDED, ROWS = 1024, 128, 4
SIGNATURE = "n_shingles long, set_key binary, bands array<long>, bits array<long>"


def signatures(text: Column, size: int) -> Column:
    """Number of shingles, name of the shingle set, band keys and one bit per sketch coordinate."""

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                items = shingles(text, size)
                if not len(items):
                    rows.append((0, None, [], []))
                    continue
                values = sketch(items, PLACES)
                bits = np.packbits((values & np.uint64(1)).astype(bool)).view(np.int64)
                rows.append((len(items), set_key(items), band_keys(values[:BANDED], ROWS).view(np.int64), bits))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "bits"])

    return F.pandas_udf(sign, SIGNATURE)(text)


def _shingle_sets(text: Column, size: int) -> Column:
    def items(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(t, size).view(np.int64) for t in texts])

    return F.pandas_udf(items, "array<long>")(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a``-``b`` pairs whose full sets have a similarity of at least ``percent``."""
    one = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    two = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    both = F.size(F.array_intersect("items_a", "items_b"))
    linked = 100 * both >= percent * (F.size("items_a") + F.size("items_b") - both)
    return staged(pairs.join(one, "a").join(two, "b").filter(linked).select("a", "b"), "links")


def _open_pairs(members: DataFrame, groups: DataFrame, percent: int, deviations: float) -> DataFrame:
    """Pairs in a bucket that are in different groups and whose sketches put them at most ``deviations`` below the limit.

    In each bucket, members outside the central member's group meet all others.  A
    pair comes from the first band that it shares.
    """
    rows = members.join(groups, members.id == groups.node, "left").drop("node")
    rows = rows.withColumn("root", F.coalesce("root", "id"))
    centre = rows.filter("id = centre").select("band", F.col("root").alias("main")).distinct()
    mixed = rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("band")
    rows = staged(rows.join(centre.join(mixed, "band"), "band").drop("centre", "shared"), "open")
    x = rows.filter("root <> main").select("band", *[F.col(c).alias(f"{c}_x") for c in ("id", "root", "bands", "bits")])
    differing = reduce(lambda s, c: s + c, [F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_x")[i])) for i in range(PLACES // 64)])
    chance = (1 - percent / 100) / 2
    most = PLACES * chance + deviations * (PLACES * chance * (1 - chance)) ** 0.5
    earlier = F.array_position("bands", F.col("band")).cast("int") - 1
    first = ~F.arrays_overlap(F.slice("bands", 1, earlier), F.slice("bands_x", 1, earlier))
    once = (F.col("root") == F.col("main")) | (F.col("id_x") < F.col("id"))
    x = x.withColumnRenamed("band", "band_x")
    pairs = x.join(rows, (F.col("band_x") == F.col("band")) & (F.col("root_x") != F.col("root")) & once & (differing <= most) & first)
    return pairs.select(F.col("id_x").alias("a"), F.col("id").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets of ``size``-word shingles have a similarity (intersection by
    union) of ``percent`` / 100 or more are linked; a component is named for its
    smallest id, and that document is kept.  A text with fewer words is one shingle;
    texts without words are linked with nothing.  Rows that repeat an id are the same
    document.  A row without an id joins the documents with an equal set, or else
    stays alone with a null component and is kept.
    """
    source = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    signed = staged(source.select("id", signatures(F.col("text"), size).alias("s")).select("id", "s.*"), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    classes = staged(classes, "classes")
    named = classes.filter("class is not null").select(F.col("class").alias("id"), "bands", "bits")

    rows = named.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("shared")).filter("shared > 1")
    met = staged(rows.join(shared, "band"), "buckets")
    weight = met.groupBy("id").agg(F.sum("shared").alias("weight"))
    centres = met.join(weight, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"))
    stars = staged(met.join(centres, "band"), "stars")
    members = stars.join(named, "id")

    wanted = weight.select(F.col("id").alias("wanted"))
    texts = source.join(wanted, F.col("id") == F.col("wanted"), "left_semi")
    sets = staged(texts.select("id", _shingle_sets(F.col("text"), size).alias("items")), "sets")

    links = _confirmed(stars.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sets, percent)
    for deviations in (0, 4.5):
        links = links.union(_confirmed(_open_pairs(members, connected_components(links), percent, deviations), sets, percent))
    groups = connected_components(links)

    roots = classes.select("set_key", "class").join(groups, F.col("class") == F.col("node"), "left")
    roots = roots.select("set_key", F.coalesce("root", "class").alias("root"))
    component = F.coalesce("root", "id")
    return signed.join(roots, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents, with all their columns, without those that a kept one stands for."""
    gone = near_duplicates(docs, doc_id, **options).filter("not kept and doc_id is not null").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs[doc_id] == gone["gone"], "left_anti")
