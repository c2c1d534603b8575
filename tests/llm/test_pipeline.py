import os
import zlib

import numpy as np

import corpus_pipeline
from barworks.llm import queries


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, now, folder).collect(), docs.schema)
        assert after.count() <= now.count() and after.exceptAll(now).count() == 0, name
        now = after
    pieces = corpus_pipeline.run(spark, folder)
    for r in pieces.collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in now.select("doc_id").collect()}
    assert now.count() > docs.count() / 2


def test_jobs_return_a_row_per_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (queries.quality_scores, queries.benchmark_overlap, queries.exact_copies, queries.near_copies):
        assert job(spark, folder).count() == n
