"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import AnalysisException

from shareshift.llm import queries
from shareshift.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_warc,
    with_originals,
)
from shareshift.llm.warc_writer import write_warc
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpus import make_df, sort_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, block: bytes = b"", *concurrent_ids: str
) -> bytes:
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: forged", "é中😀\0"),
    (
        4,
        "http://example.org/",
        make_warc_record("response", "inner", b"x").decode() * 3,
    ),
    (5, "http://example.org/", "ends with blank lines\r\n\r\n\r\n"),
    (6, "http://example.org/", generate_text(1, 300_000)),
    (None, "http://example.org/", "no id"),
]


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, as_if_large, tmp_path
):
    pages = [
        *EDGE_CASE_PAGES,
        *((n, f"http://example.org/{n}", "hot") for n in range(100, 400)),
    ]
    pages += [pages[2], pages[-1], pages[-2], pages[-2]]
    make_df(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = {b"": 2, b"hot": 399}.get(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_capture_nests_response_request_and_metadata(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (7, "http://example.org/7", EDGE_CASE_PAGES[4][2])]
    write_warc(
        make_df(spark, pages, PAGES_SCHEMA),
        path := str(tmp_path / "archives"),
        min_revisit_bytes=1,
    )
    captures_df = assemble_captures(read_warc(spark, path)).withColumn(
        "page_id", metadata_field("Page-ID").cast("long")
    )
    captures_by_id = {row.page_id: row for row in with_originals(captures_df).collect()}
    assert {
        page_id: (row.original or row).response.payload
        for page_id, row in captures_by_id.items()
    } == {page_id: (html or "").encode() for page_id, _, html in pages}
    assert [
        page_id
        for page_id, row in captures_by_id.items()
        if row.response.record_type == "revisit"
    ] == [5]
    assert (
        captures_by_id[5].response.payload == b""
        and captures_by_id[5].original.page_id == 7
    )
    assert (
        captures_by_id[3].response.target_uri
        == "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    )
    assert [request.http_head for request in captures_by_id[7].requests] == [
        "GET http://example.org/7 HTTP/1.0"
    ]


def test_each_record_is_one_gzip_member_with_correct_content_length(spark, tmp_path):
    write_warc(
        make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "archives"),
    )
    (archive,) = (tmp_path / "archives").glob("*.warc.gz")
    remaining_bytes = archive.read_bytes()
    record_types = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining_bytes).partition(
            b"\r\n\r\n"
        )
        assert (
            decompressor.eof
            and header.startswith(b"WARC/1.1\r\n")
            and block.endswith(b"\r\n\r\n")
        )
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
        remaining_bytes = decompressor.unused_data
    assert record_types[0] == b"warcinfo" and len(record_types) == 1 + 3 * len(
        EDGE_CASE_PAGES
    )


def test_assembles_records_across_archives_with_references_in_either_direction(
    spark, tmp_path
):
    first_records = [
        make_warc_record("request", "q1"),
        make_warc_record("response", "r1", b"\xff\xfe", "q1"),
        make_warc_record("response", "alone"),
    ]
    first_records += [
        make_warc_record("response", "r2", b"WARC/1.0", "q2"),
        make_warc_record("request", "orphan", b"", "missing"),
    ]
    second_records = [
        make_warc_record("metadata", "m2", b"", "r1"),
        make_warc_record("metadata", "m1", b"", "r1", "r2"),
    ]
    second_records += [make_warc_record("request", "q2", b"", "r2"), first_records[1]]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    nested_df = captures_df.select(
        "record_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "copies",
    )
    assert sort_rows(nested_df.collect()) == [
        ("<alone>", b"", [], [], 1),
        ("<r1>", b"\xff\xfe", ["<q1>"], ["<m1>", "<m2>"], 2),
        ("<r2>", b"WARC/1.0", ["<q2>"], ["<m1>"], 1),
    ]


def test_references_to_missing_capture_do_not_affect_other_captures(
    spark, as_if_large, tmp_path
):
    responses = [make_warc_record("response", f"r{n}") for n in range(500)]
    metadata_records = [
        make_warc_record("metadata", f"m{n}", b"", "missing", f"r{n}")
        for n in range(1000)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(responses + metadata_records))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).select(
        "record_id", "metadata.record_id"
    )
    assert sort_rows(captures_df.collect()) == sort_rows(
        (f"<r{n}>", [f"<m{n}>"]) for n in range(500)
    )


def test_shared_metadata_record_joins_to_every_capture_with_salting(
    spark, as_if_large, tmp_path
):
    responses = [
        make_warc_record("response", f"r{n}", b"", "crawl") for n in range(1000)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*responses, make_warc_record("metadata", "crawl")])
    )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path))).select(
        "record_id", "metadata.record_id"
    )
    assert sort_rows(captures_df.collect()) == sort_rows(
        (f"<r{n}>", ["<crawl>"]) for n in range(1000)
    )
    assert "_salt" in get_query_plan(captures_df)


def test_uncompressed_archive_is_split_across_partitions(spark, set_conf, tmp_path):
    set_conf({"spark.sql.files.maxPartitionBytes": "3001"})
    blocks = {f"<{n}>": generate_text(n, n).encode() for n in range(100)}
    (tmp_path / "plain.warc").write_bytes(
        b"".join(
            make_warc_record("resource", record_id[1:-1], block)
            for record_id, block in blocks.items()
        )
    )
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 10
    assert collect_sorted_rows(
        records_df, "record_id", "payload", "intact"
    ) == sort_rows((*entry, True) for entry in blocks.items())


@pytest.mark.parametrize("name", ["many.warc", "many.warc.gz"])
def test_no_records_are_lost_at_read_buffer_boundaries(spark, set_conf, tmp_path, name):
    set_conf({"spark.sql.files.maxPartitionBytes": "300007"})
    content = b"".join(
        make_warc_record("metadata", str(n), b"x" * (n % 7) + b"\r\n" * (n % 3))
        for n in range(100_000)
    )
    (tmp_path / name).write_bytes(
        gzip.compress(content, 1) if name.endswith(".gz") else content
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)).groupBy("intact").count()
    ) == [(True, 100_000)]


def test_corrupt_records_are_flagged_and_not_assembled(spark, tmp_path):
    # Deliberately corrupted: one record has no Content-Length header, and the last is truncated.
    record_without_length = make_warc_record("response", "b", b"x").replace(
        b"Content-Length", b"Other"
    )
    (tmp_path / "a.warc").write_bytes(
        record_without_length
        + make_warc_record("response", "a")
        + make_warc_record("response", "c", b"x" * 50)[:-20]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "record_id", "intact") == [
        ("<a>", True),
        ("<b>", False),
        ("<c>", False),
    ]
    assert collect_sorted_rows(
        assemble_captures(records_df, skip_damaged=True), "record_id"
    ) == [("<a>",)]
    with pytest.raises(ValueError, match="damaged records"):
        assemble_captures(records_df)


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(make_df(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(tmp_path))
