"""Write pages to Zstandard-compressed WARC archives, and read those archives into a DataFrame."""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, make_valid_utf8, sha1, unhex

from covey.limits import Limit
from covey.llm.batches import SLICE_BYTES, Columns, map_batches, slice_batches
from covey.llm.rows import coalesce_empty
from covey.llm.warc_format import (
    Record,
    parse_digest,
    format_record,
    pack_archive,
    skippable_frame,
    unpack_archive,
)
from covey.operators.skew import join_lookup

Item = TypeVar("Item")

# Uncompressed size at which the writer rolls over to a new archive.
ARCHIVE_BYTES = Limit("spark.covey.llm.archiveBytes", 1 << 25)

# Maximum archive size that Spark loads into memory. Tasks stream larger archives through PyArrow's file systems.
WHOLE_FILE_BYTES = Limit("spark.covey.llm.wholeFileBytes", 1 << 26)

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, page_id bigint, url string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, headers map<string, string>, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to archives in the directory ``path``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as a response,
    and the others as revisit records that refer to it. Rows tied for that id are all responses, and null ids sort
    lowest. Null ``html`` is written as an empty payload. Spaces and control characters in URLs are percent-encoded.

    Output goes through Spark's text writer, so any file system is supported and task retries leave no duplicates. That
    writer names the files ``part-*.txt`` and appends a line feed to each, which is wrapped in a skippable frame.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    canonical_pages = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pack_fn = partial(
        _pack_pages, date=date, level=level, archive_bytes=ARCHIVE_BYTES.of(pages)
    )
    archives = map_batches(
        join_lookup(payloads, canonical_pages, ["digest"], "left"),
        pack_fn,
        "archive binary",
    )
    archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none", "\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the Zstandard archives at ``path``, regardless of file name, into one ``RECORD_SCHEMA`` row per record.

    Versions, required headers, lengths, checksums and digests are validated. An invalid record has an ``error`` and no
    payload, and subsequent records are still read. A revisit record also has no payload, but carries the length and
    digest of the original. ``page_id`` and ``refers_to`` are populated for archives written by :func:`write_warc`.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= WHOLE_FILE_BYTES.of(files)
    small_files = files.filter(is_small).select("path", "content")
    large_files = files.filter(~is_small).select("path")
    return map_batches(
        small_files.unionByName(large_files, allowMissingColumns=True),
        _unpack_files,
        RECORD_SCHEMA,
    )


def _pack_pages(
    batches: Iterator[pa.RecordBatch], date: str, level: int, archive_bytes: int
) -> Iterator[Columns]:
    records = (
        _format_page_record(page, date)
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for chunk in _chunk_by_size(records, len, archive_bytes):
        yield {
            "archive": [
                pack_archive(chunk, level) + skippable_frame(b"\n").removesuffix(b"\n")
            ]
        }


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{page_id}/'.encode() + page['digest']).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["original_id"])
        headers["Refers-To-Page-ID"] = page["original_id"]
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        headers,
        http_head % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open(path)
            ) as stream:
                for records in _chunk_by_size(
                    unpack_archive(stream), _record_size, SLICE_BYTES
                ):
                    rows = [_record_to_row(path, record) for record in records]
                    yield {name: [row[name] for row in rows] for name in rows[0]}


def _record_size(record: Record) -> int:
    return (
        len(record.payload or b"")
        + sum(map(len, record.headers.values()))
        + len(record.error or "")
    )


def _open(path: str) -> BinaryIO:
    file_system, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(file_system.open_input_file(fs_path), 1 << 22)


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    headers = record.headers
    url = record.headers.get("warc-target-uri")
    digest = None if record.error else headers.get("warc-payload-digest")
    length_match = _HTTP_LENGTH.search(record.http_head or b"")
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "page_id": _parse_page_id(headers.get("page-id", "")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "payload": record.payload,
        "payload_bytes": (
            length_match and int(length_match[1])
            if record.payload is None
            else len(record.payload)
        ),
        "payload_digest": digest and parse_digest(digest)[1].hex(),
        "refers_to": _parse_page_id(headers.get("refers-to-page-id", "")),
        "headers": list(headers.items()),
        "error": record.error,
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
