"""Write web pages to WARC files, deduplicating payloads that meet a size threshold."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.storage import create_output_dir, new_file
from kickstand.llm.tasks import split_batches, ship_package
from kickstand.llm.warc_format import serialize_fields, serialize_record
from kickstand.operators.lookup import LookupTable

# Standard WARC profile for a revisit record whose payload matches an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 31


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    level: int = 1,
) -> None:
    """Write a request, a response and a metadata record for each (`page_id`, `url`, `html`).

    The output directory must be new or empty. Each partition becomes one file, with one gzip
    member per record. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    lowest page_id stores the payload, and the others become revisit records that refer to it.
    `_manifest` lists the files and is written last.

    A null html becomes an empty payload, a null url becomes about:blank, and null page_ids sort
    last. Record IDs are derived from row content, so duplicate rows produce identical records,
    which readers treat as one capture. Other columns are ignored. Empty input writes no archives.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    folder = create_output_dir(spark, path)
    payload = F.ifnull(F.col("html").cast("string"), F.lit("")).cast("binary")
    normalized_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.ifnull(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_key = F.struct(F.isnull("page_id").alias("nameless"), "page_id", "url")
    duplicates_df = (
        normalized_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    captures_df = LookupTable(duplicates_df.drop("copies"), "digest").join(
        normalized_df, "left", stored=True
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_file, folder, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", level
    )
    captures_df.mapInArrow(write_partition, "file string, captures long").write.parquet(
        f"{folder}/_manifest"
    )


def _write_file(
    folder: str, moment: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for chunk in split_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    page = next(pages, None)
    if page is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
    n_captures = 0
    with new_file(f"{folder}/{filename}") as stream:
        while page is not None:
            for record in _build_records(page, moment):
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                stream.write(compressor.compress(record) + compressor.flush())
            page, n_captures = next(pages, None), n_captures + 1
    yield pa.record_batch({"file": [filename], "captures": [n_captures]})


def _build_records(page: dict, moment: str) -> Iterator[bytes]:
    uri = _escape_uri(page["url"])
    payload = page["payload"]
    original = page["original"] or page
    response_id, original_id = (
        _record_id("response", capture, page["digest"]) for capture in (page, original)
    )

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple,
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", moment),
        ]
        fields += [
            ("WARC-Target-URI", uri),
            *extra_fields,
            ("Content-Type", content_type),
        ]
        return serialize_record(fields, block)

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        record_id = _record_id(record_type, page, page["digest"])
        return build_record(
            record_type,
            record_id,
            content_type,
            block,
            ("WARC-Concurrent-To", response_id),
        )

    host, target = _HOST_AND_PATH.match(uri).groups(default="")
    request = f"GET {target or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_concurrent_record(
        "request", "application/http;msgtype=request", request
    )

    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    response_head = b"HTTP/1.1 200 OK\r\n" + serialize_fields(headers) + b"\r\n"
    content_type = "application/http;msgtype=response"
    digest_field = ("WARC-Payload-Digest", f"sha256:{page['digest']}")
    if response_id == original_id:
        yield build_record(
            "response", response_id, content_type, response_head + payload, digest_field
        )
    else:
        revisit_fields = [
            ("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE),
            ("WARC-Refers-To", original_id),
            ("WARC-Refers-To-Target-URI", _escape_uri(original["url"])),
            ("WARC-Refers-To-Date", moment),
        ]
        yield build_record(
            "revisit",
            response_id,
            content_type,
            response_head,
            digest_field,
            *revisit_fields,
        )

    metadata = serialize_fields([("page-id", page["page_id"])])
    yield build_concurrent_record("metadata", "application/warc-fields", metadata)


def _record_id(record_type: str, page: dict, digest: str) -> str:
    record_key = f"{record_type} {page['page_id']} {digest} {page['url']}".encode()
    return (
        f"<urn:uuid:{uuid.UUID(int=xxhash.xxh3_128_intdigest(record_key), version=4)}>"
    )


def _escape_uri(url: str) -> str:
    """Percent-encode invalid URI characters, such as line breaks that would end the header."""
    return quote(url, safe=_URI_PUNCTUATION)
