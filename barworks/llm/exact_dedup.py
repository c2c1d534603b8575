"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced to
one row per digest, anti-joined with the index bucket by bucket (the index is not
shuffled), and what is new is appended.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # the built-in lower() is fast on pure ASCII but would change other letters too
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``table`` names the index table, made on first use under ``path`` (or the
    warehouse); ``buckets`` should grow with the corpus (about one per GB of index).
    One writer at a time.
    """

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def _append(self, rows: DataFrame) -> None:
        writer = rows.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest")
        (writer.option("path", self.path) if self.path else writer).mode("append").saveAsTable(self.table)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Index new documents; return one row per document with the verdict on it.

        Columns: ``doc_id``, ``keep_id`` (document that stays for this text),
        ``group_size`` (equal texts in this batch), ``kept``, ``text_sha256``.
        A text already in the index keeps its document; otherwise the largest id of
        the batch stays.  Of rows that repeat both id and text, all say ``kept``:
        they are the same document (``keep_new`` returns it once).  A null id is the
        smallest.  An empty batch gives no rows.
        """
        rows = docs.select(docs[doc_id].alias("doc_id"), F.unhex(F.sha2(normalised(docs[text]), 256)).alias("digest"))
        batch = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        if self.spark.catalog.tableExists(self.table):
            fresh = batch.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        else:
            fresh = batch
        self._append(fresh.select("digest", "keep_id"))
        known = self.spark.table(self.table)
        groups = batch.drop("keep_id").join(known, "digest")
        return rows.join(groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Index new documents and return the rows, whole, whose texts were not there before, each text once."""
        keepers = (
            self.add(docs, doc_id, text)
            .filter("kept")
            .select(F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_digest"))
            .distinct()
        )
        rows = docs.select(
            F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
            docs[doc_id].alias("key_id"),
            F.sha2(normalised(docs[text]), 256).alias("key_digest"),
        )
        # both keys spread a text with many copies over all tasks; repeats of one row meet again and merge
        kept = rows.join(keepers, rows.key_id.eqNullSafe(keepers.keep_id) & (rows.key_digest == keepers.keep_digest), "left_semi")
        return kept.dropDuplicates(["key_id", "key_digest"]).select("doc.*")
