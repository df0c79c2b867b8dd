import gzip
import hashlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kickstand.llm import queries
from kickstand.llm.captures import assemble_captures, read_records
from kickstand.llm.warc_writer import write_archives
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_sql,
)
from tests.plain import assert_tables_equal, frame

PAGE_SCHEMA = "page_id bigint, url string, html string"

# All pages and records here are synthetic test data, and some are intentionally corrupt.
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5


def record(record_type, record_id, block="", *headers):
    content_type = "warc-fields" if record_type in ("metadata", "warcinfo") else "http"
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    lines += [
        f"Content-Type: application/{content_type}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", block, "", ""]).encode()


def make_concurrent_to_header(record_id):
    return f"WARC-Concurrent-To: <{record_id}>"


def test_links_records_in_either_direction_and_across_files(spark, tmp_path):
    response = record(
        "response", "a", "HTTP/1.1 200 OK\r\nX-Long: one\r\n two\r\n\r\nbody"
    )
    metadata = record(
        "metadata", "m1", "fetch-ms: 12\r\n", make_concurrent_to_header("a")
    )
    uncompressed_records = [
        record("warcinfo", "i"),
        response,
        metadata,
        record("request", "qb", "GET /b HTTP/1.1"),
    ]
    gzip_records = [
        record(
            "request",
            "qa",
            "GET /a HTTP/1.1\r\nHost: a.example\r\n\r\n",
            make_concurrent_to_header("a"),
        ),
        record(
            "metadata",
            "m2",
            "via: seed\r\n",
            make_concurrent_to_header("gone"),
            make_concurrent_to_header("a"),
        ),
        record(
            "revisit",
            "b",
            "HTTP/1.1 200 OK\r\n\r\n",
            make_concurrent_to_header("qb"),
            "WARC-Refers-To: <a>",
        ),
        record("metadata", "m3", "", make_concurrent_to_header("qb")),
        record("revisit", "c", "", "WARC-Refers-To: <gone>"),
        record(
            "request", "lonely", "GET / HTTP/1.1", make_concurrent_to_header("gone")
        ),
        response,
        metadata,
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "sub folder/two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures = collect_by_id(
        assemble_captures(read_records(spark, str(tmp_path))), "capture_id"
    )
    a, b, c, orphan = (
        captures.pop(f"<{record_id}>") for record_id in ("a", "b", "c", "lonely")
    )
    assert not captures
    assert (a.request.first_line, a.request.fields) == (
        "GET /a HTTP/1.1",
        {"host": "a.example"},
    )
    assert (a.response.payload, a.response.fields) == (b"body", {"x-long": "one two"})
    assert [entry.fields for entry in a.metadata] == [
        {"fetch-ms": "12"},
        {"via": "seed"},
    ]
    assert (b.request.record_id, b.metadata[0].record_id) == ("<qb>", "<m3>")
    assert (b.response.original_id, b.response.payload_bytes) == ("<a>", 4)
    assert b.response.payload_sha256 == hashlib.sha256(b"body").hexdigest()
    assert (c.request, c.response.original_id, c.response.payload_bytes) == (
        None,
        None,
        None,
    )
    assert (orphan.response, orphan.metadata) == (None, [])


@pytest.mark.parametrize(
    "content", [record("response", "a", "long enough")[:-9], b"junk\r\n"]
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_payloads_round_trip_byte_for_byte(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/ü\r\nX: y", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, EMBEDDED_WARC_HEADERS])
    ]
    rows += [(None, None, "nameless"), rows[-1]]
    pages_df = frame(spark, rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )
    write_archives(
        pages_df, str(tmp_path), datetime.fromtimestamp(86_400, timezone.utc)
    )
    assert {
        gzip.decompress(path.read_bytes())[:8] for path in tmp_path.glob("*.gz")
    } == {b"WARC/1.1"}
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    captures = captures.withColumn("date", F.unix_seconds("date")).collect()
    assert len(captures) == len(rows) - 1
    assert {
        capture.metadata[0].fields.get("page-id"): capture.response.payload
        for capture in captures
    } == {
        page_id if page_id is None else str(page_id): (html or "").encode()
        for page_id, _, html in rows
    }
    assert {
        (capture.target_uri, capture.request.fields["host"], capture.date)
        for capture in captures
    } == {
        ("http://a.example/%C3%BC%0D%0AX:%20y", "a.example", 86_400),
        ("about:blank", "", 86_400),
    }


@pytest.mark.parametrize("copies", [0, 40])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, no_broadcast, copies
):
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        EMBEDDED_WARC_HEADERS,
        EMBEDDED_WARC_HEADERS,
        EMBEDDED_WARC_HEADERS,
    ] * copies
    page_ids = pa.array(range(len(payloads), 0, -1), pa.int64())
    urls = pa.array(
        [f"http://a.example/{n % 3}" for n in range(len(payloads))], pa.string()
    )
    table = pa.table(
        {"page_id": page_ids, "url": urls, "html": pa.array(payloads, pa.string())}
    )
    pq.write_table(table, tmp_path / "pages.parquet")
    expected = run_sql(queries.PAYLOAD_RECORDS_SQL, str(tmp_path))
    assert_tables_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_query_matches_sql(spark, small_data):
    expected = run_sql(queries.PAYLOAD_RECORDS_SQL, small_data)
    assert_tables_equal(queries.archived_pages(spark, small_data), expected)
