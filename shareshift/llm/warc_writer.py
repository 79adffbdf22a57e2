"""Write pages as WARC archives.

Each record is a separate gzip member, as the standard recommends. Output goes through Spark's
text writer, so any Hadoop file system is supported and a failed task leaves no partial archive.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex

from shareshift.filesystem import StorageDirectory
from shareshift.llm.documents import Batches, map_batches, sanitize_text
from shareshift.llm.warc_format import (
    FIELDS_CONTENT_TYPE,
    HTTP_CONTENT_TYPE,
    format_fields,
    format_record,
    payload_digest,
    escape_uri,
)
from shareshift.operators.joins import join_lookup

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as one capture in the new directory ``path``.

    A capture consists of a response, a request and a metadata record holding the ``page-id``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id (then URL; nulls sort lowest) is written as the response, and the others as revisit records
    that refer to it.

    A null ``html`` becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null
    id is omitted from the metadata. Record ids are derived from the page id, URL and payload, so
    duplicate rows produce duplicate records, which the reader counts as copies of one capture. Other
    columns are ignored. Each task writes one ``.warc.gz`` file, and an empty DataFrame produces an
    archive with no captures.
    """
    payload = sanitize_text("html").cast("binary")
    page = struct(col("page_id").cast("long").alias("page_id"), sanitize_text("url"))
    rows = pages.select(page.alias("page"), payload.alias("payload"))
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows_with_original = join_lookup(
        rows, duplicates, ["content"], ["page"], "left"
    ).select("page", "original", "payload")
    members = map_batches(
        rows_with_original,
        partial(_serialize_batches, date=date, level=compression_level),
        "members binary",
    )
    # The text writer appends a separator to every row, so each row omits its final zero byte and lineSep restores it.
    members.select(col("members").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )

    output_dir = StorageDirectory(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _serialize_batches(batches: Batches, date: str, level: int) -> Batches:
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    warcinfo_block = format_fields(
        {"software": "shareshift", "format": "WARC File Format 1.1"}
    )
    warcinfo_records = [
        format_record(
            {**warcinfo_headers, "Content-Type": FIELDS_CONTENT_TYPE}, warcinfo_block
        )
    ]
    yield pa.record_batch({"members": [_compress_records(warcinfo_records, level)]})
    for batch in batches:
        captures = (
            _build_capture_records(**row, date=date) for row in batch.to_pylist()
        )
        yield pa.record_batch(
            {
                "members": pa.array(
                    [_compress_records(records, level) for records in captures],
                    pa.binary(),
                )
            }
        )


def _compress_records(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as a gzip member and drop the final byte of the output.

    That byte is the most significant byte of the last record's size, which is 0 below 16 MiB.
    """
    return b"".join(gzip.compress(record, level, mtime=0) for record in records)[:-1]


def _build_capture_records(
    page: dict, original: dict | None, payload: bytes, date: str
) -> Iterator[bytes]:
    digest = payload_digest(payload)
    uri = escape_uri(page["url"])
    capture_id = _make_record_id("response", page, digest)
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": capture_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": f"{HTTP_CONTENT_TYPE}; msgtype=response",
    }
    if original in (None, page):
        yield format_record(
            response_headers, HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    else:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(
            response_headers | revisit_headers, HTTP_HEADER_TEMPLATE % len(payload)
        )

    def build_companion_record(
        record_type: str, extra_headers: dict[str, str], block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, page, digest),
            "WARC-Date": date,
        }
        return format_record(
            {**headers, "WARC-Concurrent-To": capture_id, **extra_headers}, block
        )

    request_headers = {
        "WARC-Target-URI": uri,
        "Content-Type": f"{HTTP_CONTENT_TYPE}; msgtype=request",
    }
    yield build_companion_record(
        "request", request_headers, f"GET {uri} HTTP/1.0\r\n\r\n".encode()
    )
    yield build_companion_record(
        "metadata",
        {"Content-Type": FIELDS_CONTENT_TYPE},
        format_fields({"page-id": page["page_id"]}),
    )


def _make_record_id(record_type: str, page: dict, digest: str) -> str:
    name = f"{record_type} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
