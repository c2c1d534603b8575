"""Web archives: write crawled pages as WARC files, read records back, and assemble them into captures.

A capture is one fetch of one address.  Archives hold it as up to three kinds of
record (request, response or revisit, metadata) that may lie anywhere and name
each other through ``WARC-Concurrent-To``.  Archives are written by Spark's own
text writer (its line separator is the record separator), gzip-compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.config import new_scratch_dir
from barworks.llm.staging import staged

CRLF = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """record_id string, type string, concurrent_to array<string>, target_uri string, date string,
payload_bytes long, payload_digest string, fields map<string,string>, payload binary"""


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, the form that WARC digests have."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, uri: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """A WARC record without the two line breaks that end it."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: "), record_id, F.lit(f"{CRLF}WARC-Target-URI: "), uri]
    for name, value in headers:
        lines += [F.lit(f"{CRLF}{name}: "), value]
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit(f"{CRLF}Content-Type: {content_type}{CRLF}Content-Length: "), length, F.lit(CRLF * 2), block)


def write_pages(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = 64 << 20) -> None:
    """Write ``page_id, url, html`` rows as WARC archives under ``path``, three records a page.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest ``page_id`` is written as response; the others become revisit records
    without the payload.  A null html or url is empty.  White space in an address is
    percent-encoded.  Rows that repeat a ``page_id`` and its payload are written as
    rows like any other; null ids count as largest.  Archives hold about
    ``archive_bytes`` of payload each.
    """
    uri = F.coalesce(pages["url"].cast("string"), F.lit(""))
    for char, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        uri = F.replace(uri, F.lit(char), F.lit(code))
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"], uri.alias("uri"), html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    payload = F.octet_length("html")
    size = rows.agg(F.avg(payload)).first()[0] or 0
    rank = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "uri")
    first = rows.filter(payload >= min_bytes).groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("copies"))
    first = first.filter("copies > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left")
    revisit = (payload >= min_bytes) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    rows = rows.select(
        "*",
        F.coalesce(revisit, F.lit(False)).alias("revisit"),
        *[F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")).alias(c) for c in ("request", "response", "metadata")],
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    date = ("WARC-Date", F.col("date"))
    linked = ("WARC-Concurrent-To", F.col("response"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), payload.cast("string"), F.lit(CRLF * 2))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    get = F.concat(F.lit("GET "), "uri", F.lit(f" HTTP/1.1{CRLF * 2}"))
    seen = [("WARC-Profile", F.lit(IDENTICAL)), ("WARC-Refers-To-Target-URI", F.coalesce("first.uri", F.lit("")))]
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF))
    about = F.concat(about, F.when(F.col("revisit"), F.concat(F.lit("refers-to-page: "), F.coalesce(F.col("first.page_id").cast("string"), F.lit("")), F.lit(CRLF))).otherwise(""))
    message = "application/http; msgtype="
    records = F.array(
        _record("request", F.col("request"), F.col("uri"), [date, linked], f"{message}request", get),
        F.when(F.col("revisit"), _record("revisit", F.col("response"), F.col("uri"), [date, digest, *seen], f"{message}response", http)).otherwise(
            _record("response", F.col("response"), F.col("uri"), [date, digest], f"{message}response", F.concat(http, "html"))
        ),
        _record("metadata", F.col("metadata"), F.col("uri"), [date, linked], "application/warc-fields", about),
    )
    writer = rows.select(F.explode(records).alias("record")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(3, int(3 * archive_bytes / max(size, 1000)))).text(path)


def _headers(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs if name.strip()]


def records(archive: io.BufferedIOBase, with_payload: bool = False) -> Iterator[dict]:
    """The records of one uncompressed WARC stream.  A cut-off last record is skipped."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := archive.readline()).strip():
            lines.append(line)
        pairs = _headers(lines)
        head = dict(pairs)
        length = int(head.get("content-length", 0))
        block = archive.read(length)
        if len(block) < length:
            return
        kind, fields, payload = head.get("warc-type"), {}, block
        if "application/http" in head.get("content-type", ""):
            top, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(_headers(top.split(b"\r\n")[1:]))
        elif "warc-fields" in head.get("content-type", ""):
            fields = dict(_headers(block.split(b"\r\n")))
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if kind == "revisit":
            size = int(fields.get("content-length", 0))
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": head.get("warc-record-id"),
            "type": kind,
            "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
            "target_uri": head.get("warc-target-uri"),
            "date": head.get("warc-date"),
            "payload_bytes": size,
            "payload_digest": digest,
            "fields": list(fields.items()),
            "payload": payload if with_payload else None,
        }


def read_records(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """All records of the archives under ``path`` (plain or gzip), with the payload only if asked for.

    An archive is read whole by one task, so archives should stay in the usual size
    of about a gigabyte or less.
    """
    kinds = pa.struct(
        [("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("target_uri", pa.string()), ("date", pa.string())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                found, size = [], 0
                for record in records(stream, with_payload):
                    found.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_struct_array(pa.array(found, kinds))
                        found, size = [], 0
                yield pa.RecordBatch.from_struct_array(pa.array(found, kinds))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble(found: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is the response, revisit or resource record; the other two are
    arrays of the records joined to it through concurrent-to links, in order of id:
    links of either direction count, and a record may be linked by way of another
    one (metadata of a request).  Empty arrays stand for missing records; records
    that belong to no capture are left out.
    """
    answers = ("response", "revisit", "resource")
    link = found.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    links = link.union(link.select("b", "a")).distinct()
    captures = found.filter(F.col("type").isin(*answers))
    near = links.join(captures.select(F.col("record_id").alias("b")), "b").select(F.col("a").alias("member"), F.col("b").alias("capture"))
    far = links.join(near.withColumnRenamed("member", "b"), "b").select(F.col("a").alias("member"), "capture")
    member = near.withColumn("far", F.lit(0)).union(far.withColumn("far", F.lit(1)))
    member = member.groupBy("member").agg(F.min(F.struct("far", "capture"))["capture"].alias("capture"))
    rest = found.filter(~F.col("type").isin(*answers))
    rest = rest.join(member, rest.record_id == member.member).select("capture", F.struct(*found.columns).alias("record"))
    part = F.struct("record.record_id", "record.target_uri", "record.date", F.map_entries("record.fields").alias("fields"))

    def of(kind: str) -> Column:
        listed = F.array_sort(F.collect_list(F.when(F.col("record.type") == kind, part)))
        return F.transform(listed, lambda r: r.withField("fields", F.map_from_entries(r["fields"])))

    parts = rest.groupBy("capture").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    whole = captures.select("record_id", F.struct(*found.columns).alias("response"))
    whole = whole.join(parts, whole.record_id == parts.capture, "left")
    empty = F.array().cast(parts.schema["requests"].dataType)
    return whole.select("record_id", "response", F.coalesce("requests", empty).alias("requests"), F.coalesce("metadata", empty).alias("metadata"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and return what the archives say of each page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    (response or revisit) and ``refers_to`` (for a revisit, the page holding the payload).
    """
    path = new_scratch_dir(pages.sparkSession, "warc")
    write_pages(pages, path)
    captures = assemble(staged(read_records(pages.sparkSession, path).drop("payload"), "warc-records"))
    about, kind = F.col("metadata")[0]["fields"], pages.schema["page_id"].dataType
    return captures.select(
        F.nullif(about["page-id"], F.lit("")).cast(kind).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.nullif(about["refers-to-page"], F.lit("")).cast(kind).alias("refers_to"),
    )
