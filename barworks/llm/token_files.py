"""Token ids of a corpus in compressed binary files, in order of document id.

A file is a row of frames.  Each frame holds whole documents: their ids and
lengths, then range-coded blocks with a checksum each.  Frames carry the number of their file
and their place in it, so documents can be numbered through the whole corpus.
Spark writes the files, one per range of document ids, with a line break behind each frame.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barworks.llm.range_coder import compress, expand
from barworks.llm.staging import staged
from barworks.llm.tokens import encoder, tokenizer_text

MAGIC = b"BWTOKEN1"
#: Ids in a frame, unless one document has more.
FRAME = 2_000_000
NO_ID = -(2**63)


def pack_frame(shard: int, place: int, docs: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    blocks = compress(ids)
    head = np.array([shard, place, len(docs), len(blocks)], "<i8").tobytes()
    head += np.array([*docs, *lengths, *map(len, blocks)], "<i8").tobytes()
    return MAGIC + head + zlib.crc32(head).to_bytes(4, "little") + b"".join(blocks) + b"\n"


def frames(data: memoryview) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(file number, place, document ids, lengths, token ids) of each frame; damage raises an error."""
    at = 0
    while at < len(data):
        if bytes(data[at : at + 8]) != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        shard, place, docs, blocks = np.frombuffer(data, "<i8", 4, at + 8).tolist()
        size = 8 * (4 + 2 * docs + blocks)
        if zlib.crc32(data[at + 8 : at + 8 + size]) != int.from_bytes(data[at + 8 + size : at + 12 + size], "little"):
            raise ValueError("a frame's header is damaged")
        table = np.frombuffer(data, "<i8", 2 * docs + blocks, at + 40)
        at += 12 + size
        parts = []
        for n in table[2 * docs :].tolist():
            parts.append(bytes(data[at : at + n]))
            at += n
        at += 1
        lengths = table[docs : 2 * docs]
        yield shard, place, table[:docs], lengths, expand(parts, int(lengths.sum()))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text", files: int | None = None) -> None:
    """Encode whole texts (null: empty), each followed by ``end_id``, into ``files`` files under ``path``.

    ``doc_id`` must be an integer column; rows without an id come first, rows that
    repeat one follow each other.  By default a file gets about 32 MB of text.
    """
    tokenizer = tokenizer_text(tokenizer_path)
    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    files = files or 1 + (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // (32 << 20)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, place, keys, found, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for key, ids in zip(batch["id"], encoder(tokenizer).encode(batch["text"], end_id)):
                keys.append(key)
                found.append(ids)
                size += len(ids)
                if size >= FRAME:
                    yield pd.DataFrame({"frame": [pack_frame(shard, place, keys, [*map(len, found)], np.concatenate(found))[:-1]]})
                    place, keys, found, size = place + 1, [], [], 0
        if keys:
            yield pd.DataFrame({"frame": [pack_frame(shard, place, keys, [*map(len, found)], np.concatenate(found))[:-1]]})

    ordered = rows.withColumn("id", F.coalesce("id", F.lit(NO_ID))).repartitionByRange(files, "id").sortWithinPartitions("id")
    # the text writer copies bytes as they are
    ordered.mapInPandas(write, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents from token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for shard, place, keys, lengths, ids in frames(memoryview(content)):
                    parts = np.split(ids, np.cumsum(lengths)[:-1])
                    out = pd.DataFrame({"shard": shard, "place": place, "doc_id": keys, "before": np.cumsum(lengths) - lengths, "n_tokens": lengths})
                    out["ids_crc32"] = [zlib.crc32(p.astype("<u4").tobytes()) for p in parts]
                    yield out.assign(ids=[p.astype(np.int32) for p in parts]) if with_ids else out

    schema = "shard long, place long, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = staged(spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema), "tokens")
    # one row per frame, a few megabytes each
    sizes = found.groupBy("shard", "place").agg(F.sum("n_tokens").alias("size"))
    before = W.orderBy("shard", "place").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select("shard", "place", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return found.join(F.broadcast(sizes), ["shard", "place"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        (F.col("first") + F.col("before")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *["ids"] * with_ids,
    )
