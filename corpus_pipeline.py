"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept; its result is written before the next stage reads it.  Documents that the
quality model rejects go first, then exact copies (the one with the largest id
stays), near copies (five-word shingles, similarity 0.8; the smallest id stays) and
documents with benchmark passages.  The rest is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.config import new_scratch_dir
from barworks.llm import decontamination, exact_dedup, near_dedup, packing, quality
from barworks.llm.queries import tokenizer_file
from barworks.llm.staging import staged
from barworks.plans.inputs import read_input


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit(docs, read_input(spark, data_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    path = new_scratch_dir(spark, "digest-index")
    return exact_dedup.DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path).keep_new(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_each(docs, size=5, percent=80)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_input(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", no_near_copies),
    ("benchmark decontamination", no_benchmark_passages),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``: one row per packed piece, with its token ids."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
