"""Tests for lossless WARC round trips and for capture assembly from hand-written synthetic records."""

import gzip
import hashlib
import zlib

import pytest

from chartloom.llm import queries, queries_sql, warc_format
from chartloom.llm.warc import assemble_captures, read_records, write_archives
from chartloom.operators import skew
from tests.llm.corpus import documents, sort_null_safe, generate_prose
from tests.support import (
    assert_matches_sql,
    spark_settings,
    read_table_rows,
    write_files,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_type: str, record_id: str, block: str, *headers: str) -> bytes:
    content_type = (
        "application/warc-fields"
        if record_type in ("metadata", "warcinfo")
        else "application/http"
    )
    lines = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        f"Content-Type: {content_type}",
        *headers,
    ]
    return "\r\n".join(
        ["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode("latin-1")


def test_archived_pages_match_sql(spark, tables):
    assert_matches_sql(
        queries.archived_pages(spark, tables), tables, queries_sql.ARCHIVED_PAGES
    )


def test_rerun_after_interruption_matches_python_reference(spark, tables, tmp_path):
    # Simulate partial output left by an interrupted run.
    write_files(tmp_path, {"archives/run-1/part-0.warc.gz": "cut off"})
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(tables, "pages")
    }
    original_ids = {
        data: page_id for page_id, data in sorted(payloads.items()) if len(data) >= 1000
    }
    expected = []
    for page_id, data in payloads.items():
        dedup_fields = (
            ("response", None)
            if original_ids.get(data, page_id) == page_id
            else ("revisit", original_ids[data])
        )
        expected.append(
            (page_id, len(data), hashlib.sha1(data).hexdigest(), *dedup_fields)
        )
    assert sort_null_safe(
        queries.archived_pages(spark, tables, str(tmp_path)).collect()
    ) == sort_null_safe(expected)


def test_streams_uncompressed_archive_across_splits(spark, tmp_path):
    payloads = [
        f"{generate_prose(n, 20)}\r\n\r\nWARC/1.0\r\n" * (n % 4) for n in range(60)
    ]
    archive = b"".join(
        record("response", str(n), f"HTTP/1.1 200 OK\r\n\r\n{text}")
        for n, text in enumerate(payloads)
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        assert [
            row.payload.decode() for row in read_records(spark, str(tmp_path)).collect()
        ] == payloads


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_and_heavily_duplicated_pages_round_trip_exactly(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    nested_record = record("response", "inner", "HTTP/1.1 200 OK\r\n\r\nx").decode()
    texts = [
        None,
        "",
        "\r\n\r\n\0",
        nested_record,
        "x" * 999,
        "x" * 999,
        generate_prose(1, 50_000),
        *["é" * 500] * 150,
    ]
    rows = [(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "é" * 500),
        (-1, "http://example.com/a b\r\nWARC-Type: x", "odd address"),
    ]
    write_archives(
        documents(spark, rows + rows[-3:], PAGE_SCHEMA), str(tmp_path / "archives")
    )

    def get_page_id(metadata: dict | None) -> int | None:
        return int(metadata["page-id"]) if metadata else None

    captures = assemble_captures(
        read_records(spark, str(tmp_path / "archives"))
    ).collect()
    assert sort_null_safe(
        (get_page_id(row.metadata), row.payload.content) for row in captures
    ) == sort_null_safe((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert all(
        row.payload.digest == hashlib.sha1(row.payload.content).hexdigest()
        for row in captures
    )
    revisits = [row for row in captures if row.record_type == "revisit"]
    original_ids = {
        get_page_id(row.metadata): get_page_id(row.original.metadata)
        for row in revisits
    }
    assert original_ids == dict.fromkeys([None, *range(7, 156)], 156)
    unsafe_url_capture = next(
        row for row in captures if get_page_id(row.metadata) == -1
    )
    assert (
        unsafe_url_capture.request.http_start
        == "GET /a%20b%0D%0AWARC-Type:%20x HTTP/1.1"
    )
    assert unsafe_url_capture.request.fields == {"host": "example.com"}


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = documents(
        spark,
        [(1, "http://example.com", "one"), (2, "http://example.org", "two")],
        PAGE_SCHEMA,
    )
    write_archives(pages.coalesce(1), str(tmp_path / "archives"))
    (archive_path,) = (tmp_path / "archives").glob("*.warc.gz")
    remaining, members = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split()[2] for member in members] == [
        b"request",
        b"response",
        b"metadata",
    ] * 2
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_large_gzip_member_round_trips_with_writer_separator():
    content = bytes(2**24 + 5)
    assert (
        gzip.decompress(
            warc_format.without_final_zero(gzip.compress(content, 1)) + b"\0"
        )
        == content
    )


def test_joins_records_across_files_in_either_link_direction(spark, tmp_path):
    ok_headers = "HTTP/1.1 200 OK\r\nServer: one\r\n two\r\n\r\n"
    first = [
        record("warcinfo", "info", "software: none\r\n"),
        record(
            "metadata", "m1", "via: request\r\nhops: 1\r\n", "WARC-Concurrent-To: <q1>"
        ),
        record(
            "response",
            "r1",
            ok_headers + "\xff\xfe",
            "WARC-Concurrent-To: <q1>",
            "WARC-Concurrent-To: <m2>",
        ),
        record("revisit", "r3", ok_headers, "WARC-Refers-To: <lost>"),
        record(
            "request",
            "q9",
            "GET /orphan HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To: <lost>",
        ),
    ]
    second = [
        record("request", "q1", "GET /one HTTP/1.1\r\n\r\n"),
        record(
            "metadata",
            "m2",
            "via: response\r\nlang: en\r\n",
            "WARC-Concurrent-To: <r1>",
        ),
        record(
            "request", "q2", "GET /two HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r2>"
        ),
        record("revisit", "r2", ok_headers, "WARC-Refers-To: <r1>"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second + first[2:3]))
    )
    original, revisit, unmatched = (
        assemble_captures(read_records(spark, str(tmp_path)))
        .orderBy("record_id")
        .collect()
    )
    assert (original.request.http_start, original.response.fields) == (
        "GET /one HTTP/1.1",
        {"server": "one two"},
    )
    assert (
        original.metadata
        == {"via": "request", "hops": "1", "lang": "en"}
        == revisit.original.metadata
    )
    assert (revisit.request.record_id, revisit.metadata, revisit.payload.content) == (
        "<q2>",
        None,
        b"\xff\xfe",
    )
    assert (
        unmatched.record_type,
        unmatched.request,
        unmatched.payload,
        unmatched.original,
    ) == ("revisit", None, None, None)


def test_capture_merges_many_metadata_records(spark, tmp_path):
    metadata_records = [
        record(
            "metadata", f"m{n:03}", f"note{n % 2}: {n}\r\n", "WARC-Concurrent-To: <q>"
        )
        for n in range(500)
    ]
    request = record(
        "request", "q", "GET / HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r>"
    )
    (tmp_path / "one.warc").write_bytes(
        b"".join(
            [
                *metadata_records,
                request,
                record("response", "r", "HTTP/1.1 200 OK\r\n\r\n"),
            ]
        )
    )
    (capture,) = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert (capture.request.record_id, capture.metadata) == (
        "<q>",
        {"note0": "0", "note1": "1"},
    )


def test_parses_records_across_chunk_boundaries():
    archive = record("response", "a", "HTTP/1.1 200 OK\r\n\r\nbody") * 3
    records = warc_format.parse_records(
        (archive[offset : offset + 1] for offset in range(len(archive))), "file"
    )
    assert [row["payload"] for row in records] == [b"body"] * 3


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-8], lambda data: data[:-14], lambda data: b"junk" + data],
)
def test_rejects_corrupt_archive(damage):
    with pytest.raises(ValueError, match="broken.warc"):
        list(
            warc_format.parse_records(
                [damage(record("resource", "a", "0123456789"))], "broken.warc"
            )
        )


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert (
        assemble_captures(read_records(spark, str(tmp_path / "archives"))).count() == 0
    )
