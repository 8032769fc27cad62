"""Web archives: pages written as WARC records, and a reader that salvages damaged archives.

The writer is Spark's own text writer with the record end as its line separator, so archives land on
whatever storage the folder names.  The reader takes plain archives and gzip archives, with one member
for each record or for many.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import read_table, shared_folder

RECORD_END = "\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER_START = b"\x1f\x8b\x08"
LEAST_REVISIT_BYTES = 1000

FOUND = "file string, member long, start long, end long, problem string, record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_sha1 string, payload binary"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Adds payload, payload_bytes, payload_digest and refers_to to pages (page_id, url, html).

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id is stored and the others
    refer to it; rows that share this page_id are all stored.  A null html is an empty payload.  Equal
    payloads without any page_id are all stored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    repeated = (
        pages.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("stored_id")), F.col("stored_id"))
    return pages.join(repeated, "payload_digest", "left").withColumn("refers_to", refers).drop("stored_id")


def record_text(date: Column) -> Column:
    """One WARC record, without its end, for a row of ``with_revisits``."""

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(page("page_id"), F.lit("<urn:page:>"))),
        header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.translate("url", "\r\n", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Refers-To", page("refers_to")),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 2000) -> None:
    """Writes a record for each page (page_id, url, html) into gzip archives in a new ``folder``."""
    records = with_revisits(pages).select(record_text(F.current_timestamp()).alias("value"))
    records.write.options(lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=records_per_file).text(folder)


class Found(NamedTuple):
    """A record, or with ``problem`` a quarantined gap, at bytes ``start`` to ``end`` of an unpacked member."""

    member: int
    start: int
    end: int
    problem: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_sha1: str | None = None
    payload: bytes | None = None


def read_record(data: bytes, at: int, member: int) -> Found | str:
    """The record that begins at ``at``, or what is wrong with it."""
    head_end = data.find(b"\r\n\r\n", at)
    if not VERSION_LINE.match(data, at):
        return "no version line"
    if head_end < 0:
        return "header without end"
    fields = {}
    for line in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            return "malformed header line"
        fields[name.strip().lower()] = value.strip()
    if not (length := fields.get("content-length", "")).isascii() or not length.isdigit():
        return "no content length"
    begin, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "content length does not lead to a record end"
    payload, size = data[begin:end], int(length)
    if "http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(told[1]) if told else len(payload)
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").partition(":")[2]
    if kind == "revisit":
        sha1 = digest
    else:
        own = hashlib.sha1(payload)
        sha1, size = own.hexdigest(), len(payload)
        if fields.get("warc-payload-digest", "").startswith("sha1:") and digest.lower() != sha1 and digest != base64.b32encode(own.digest()).decode():
            return "payload digest differs"
    return Found(member, at, end + 4, None, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, sha1, payload)


def salvage_records(data: bytes, member: int = 0) -> Iterator[Found]:
    """All sound records of plain archive bytes; what lies between them is given as gaps."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        found = read_record(data, at, member)
        if isinstance(found, Found):
            if gap is not None:
                yield Found(member, gap, at, problem)
                gap = None
            yield found
            at = found.end
        else:
            if gap is None:
                gap, problem = at, found
            following = VERSION_LINE.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap is not None:
        yield Found(member, gap, len(data), problem)


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive's bytes, plain or gzip, and its gaps.

    After a damaged member the search goes on at the next member that unpacks; the sound records before
    the damage are kept.  A gap in packed bytes has ``member`` -1 and counts from the archive's start.
    """
    if not data.startswith(MEMBER_START) and VERSION_LINE.search(data):
        yield from salvage_records(data)
        return
    at, gap = 0, None
    while at < len(data):
        content, end = unpack_member(data, at)
        if end is not None:
            if gap is not None:
                yield Found(-1, gap, at, "damaged member")
                gap = None
            yield from salvage_records(content, at)
            at = end
            continue
        for found in salvage_records(content, at):
            if found.problem is None:
                yield found
        gap = at if gap is None else gap
        following = data.find(MEMBER_START, at + 1)
        at = following if following > 0 else len(data)
    if gap is not None:
        yield Found(-1, gap, len(data), "damaged member")


def unpack_member(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``at`` and where the member ends.

    A damaged member, or one without an end, gives what unpacks before the damage, and no end.  Only the member's own
    bytes are read, so an archive takes time in proportion to its length, however many members it has.
    """
    unpack, parts, packed = zlib.decompressobj(31), [], memoryview(data)
    while at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(packed[at : at + step]))
        except zlib.error:
            with suppress(zlib.error):  # the step with the damage again, in single bytes
                for i in range(at, min(at + step, len(data))):
                    parts.append(before.decompress(packed[i : i + 1]))
            break
        if unpack.eof:
            return b"".join(parts), min(at + step, len(data)) - len(unpack.unused_data)
        at += step
    return b"".join(parts), None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record and every quarantined gap (``problem`` is set) of the archives in ``folder``.

    An archive is read whole by one task; ``with_payload`` false leaves the payload bytes out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("member", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), *((x, pa.string()) for x in ("problem", "record_type", "record_id", "target_uri", "refers_to")), ("payload_bytes", pa.int64()), ("payload_sha1", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    size += len(found.payload or b"") if with_payload else 0
                    rows.append({"file": path.as_py(), **found._asdict()} | ({} if with_payload else {"payload": None}))
                    if size > 8 << 20 or len(rows) > 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, FOUND)


def page_number(urn: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({urn}, 'urn:page:([^>]*)', 1) as long)")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and lists the records that come back."""
    archives = shared_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return (
        read_archives(spark, archives, with_payload=False)
        .filter(F.col("problem").isNull())
        .select(page_number("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", page_number("refers_to").alias("refers_to"))
    )
