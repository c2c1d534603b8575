"""Training-data jobs over a folder of input tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.config import new_scratch_dir
from barworks.llm import byte_bpe, decontamination, exact_dedup, language_model, near_dedup, packing, quality, repeats, source_audit, token_files, warc
from barworks.plans.inputs import read_input


def tokenizer_file() -> str:
    """The tokenizer these jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_checksum(column: str) -> Column:
    """CRC-32 of an id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC and report what reading the archives back says of each page."""
    return warc.archive_round_trip(read_input(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a third of them, by a checksum of the id, is held out from training."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    model = quality.fit(docs, labels.filter(id_checksum("doc_id") % 3 != 1))
    scored = docs.select("doc_id", (id_checksum("doc_id") % 3 == 1).alias("held_out"), quality.quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all documents lies in training sequences of 4096 tokens, with a checksum of its ids."""
    return packing.pack_documents(read_input(spark, data_dir, "documents"), tokenizer_file(), with_ids=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages that benchmark items have too."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_hits(docs, read_input(spark, data_dir, "benchmark")).select(
        "doc_id",
        F.col("hits.n_words"),
        F.col("hits.n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        F.col("hits.spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, by a new digest index over all documents."""
    path = new_scratch_dir(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path)
    return index.add(read_input(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(read_input(spark, data_dir, "documents"), size=3, percent=85)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of all documents under a model of nine tenths of them; the rest, by a checksum of the id, is held out."""
    docs = read_input(spark, data_dir, "documents")
    scored = language_model.score_texts(docs, id_checksum("doc_id") % 10 != 0)
    return scored.withColumn("held_out", ~F.col("train")).drop("train")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the passages of 200 bytes or more that occur more than once."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return repeats.without_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("cleaned.kept")).alias("n_removed"),
        "cleaned.n_spans",
        F.sha2("cleaned.kept", 256).alias("kept_sha256"),
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report what reading them back gives."""
    path = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(read_input(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path, with_ids=False)


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the ids again, and report a digest of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_input(spark, data_dir, "documents"), ranks, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_audit.audit_sources(read_input(spark, data_dir, "documents"))
