"""Read WARC files and assemble their records into one nested row per capture.

A crawler stores each fetch as request, response and metadata records. These may be non-adjacent
or in different files, and are linked only by the WARC-Concurrent-To header.
"""

import hashlib
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kickstand.llm.joins import salted_join
from kickstand.llm.storage import open_file
from kickstand.llm.tasks import ship_package
from kickstand.llm.warc_format import Fields, parse_fields, parse_records, split_http
from kickstand.operators.lookup import LookupTable

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "first_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
    }
)

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_BATCH = 4 * 2**20
_HEADER_BYTES = 500


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the *.warc and *.warc.gz files under a directory into one row per record.

    Files are streamed in batches of a few MB. `fields` holds the HTTP headers, or a metadata
    record's own fields, keyed by lowercase name. `payload_bytes` and `payload_sha256` are computed
    from the bytes read, even when `payload` is omitted. A missing record id is derived from the
    file path and position. A corrupt file fails the job with an error that includes its path.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_files = partial(_read_warc_files, with_payloads)
    return files_df.select("path").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into `capture_id`, `target_uri`, `date`, `request`, `response`, `metadata` rows.

    A capture is a response, revisit or resource record plus the request and metadata records
    linked to it by WARC-Concurrent-To in either direction. An unmatched request or metadata record
    becomes its own capture with a null response. If there are several requests, the one with the
    lowest id is kept; `metadata` is an array sorted by id. Records are deduplicated by id, and
    other record types, such as warcinfo, are ignored.

    For a revisit, `response.original_id` identifies the capture that holds the payload, and the
    payload size and digest come from that capture. All three are null if it is missing from the
    input. `records` is scanned several times, so materialize it first.
    """
    responses = records.where(F.col("record_type").isin(*_RESPONSE_RECORD_TYPES))
    related = records.where(F.col("record_type").isin(*_RELATED_RECORD_TYPES))
    linked = _deduplicate_records(related).join(
        _match_related_records(responses, related), "record_id", "left"
    )
    capture_records = _resolve_revisits(responses).unionByName(
        linked, allowMissingColumns=True
    )

    def struct_if_type(*types: str, extra_columns: tuple[str, ...] = ()) -> Column:
        record = F.struct(
            "record_id", "file", "position", "first_line", "fields", *extra_columns
        )
        return F.when(F.col("record_type").isin(*types), record)

    def min_by_record_id(record: Column) -> Column:
        return F.min_by(
            record,
            F.when(record.isNotNull(), F.struct("record_id", "file", "position")),
        )

    response_columns = (
        "record_type",
        "original_id",
        "payload_bytes",
        "payload_sha256",
        "payload",
    )
    precedence = F.struct(
        F.col("record_type").isin(*_RELATED_RECORD_TYPES), "file", "position"
    )
    return capture_records.groupBy(
        F.ifnull("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min_by("target_uri", precedence).alias("target_uri"),
        F.try_to_timestamp(F.min_by("date", precedence)).alias("date"),
        min_by_record_id(struct_if_type("request")).alias("request"),
        min_by_record_id(
            struct_if_type(*_RESPONSE_RECORD_TYPES, extra_columns=response_columns)
        ).alias("response"),
        F.array_sort(F.collect_list(struct_if_type("metadata")), _compare_by_id).alias(
            "metadata"
        ),
    )


def _match_related_records(responses: DataFrame, related: DataFrame) -> DataFrame:
    """Map each related record's `record_id` to the lowest `capture_id` it shares an id with."""
    join_key = F.explode(F.array_append("concurrent_to", F.col("record_id"))).alias(
        "id"
    )
    capture_ids = responses.select(join_key, "record_id").groupBy("id")
    capture_ids = capture_ids.agg(F.min("record_id").alias("capture_id"))
    matches = salted_join(
        related.select(join_key, "record_id", "file", "position"), capture_ids, "id"
    )
    return matches.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))


def _resolve_revisits(responses: DataFrame) -> DataFrame:
    """Add the original payload's size and digest to revisits. The join key may be heavily skewed."""
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = ["payload_bytes", "payload_sha256"]
    revisits = responses.where(is_revisit).drop(*payload_columns)
    non_revisits = responses.where(~is_revisit)
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = non_revisits.join(referenced_ids, "record_id", "left_semi").groupBy(
        "record_id"
    )
    originals = originals.agg(F.min(F.struct(*payload_columns)).alias("first")).select(
        F.col("record_id").alias("refers_to"),
        F.col("record_id").alias("original_id"),
        "first.*",
    )
    resolved = LookupTable(originals, "refers_to").join(revisits, "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    first_record = F.min_by(F.struct("*"), F.struct("file", "position")).alias("first")
    value_columns = [f"first.{name}" for name in records.columns if name != "record_id"]
    return (
        records.groupBy("record_id")
        .agg(first_record)
        .select("record_id", *value_columns)
    )


def _compare_by_id(one: Column, other: Column) -> Column:
    left_id = one["record_id"]
    right_id = other["record_id"]
    return (left_id > right_id).cast("int") - (left_id < right_id).cast("int")


def _read_warc_files(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for position, (header, block) in enumerate(_iter_warc_records(path)):
            rows.append(_record_to_row(path, position, header, block, with_payloads))
            batch_bytes += _HEADER_BYTES + len(block)
            if batch_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_warc_records(path: str) -> Iterator[tuple[Fields, bytes]]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 2**20)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(pa.CompressedInputStream(stream, "gzip"), 2**20)
        try:
            yield from parse_records(stream)
        except (ValueError, OSError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _record_to_row(
    path: str, position: int, header: Fields, block: bytes, with_payloads: bool
) -> dict:
    first_values = {name: values[0] for name, values in header.items()}
    record_type = first_values.get("warc-type", "").lower()
    content_type = first_values.get("content-type", "").lower()
    first_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        first_line, fields, payload = split_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(block)
    has_payload = record_type in ("response", "resource")
    return {
        "file": path,
        "position": position,
        "record_id": first_values.get("warc-record-id") or f"<{path}#{position}>",
        "record_type": record_type,
        "target_uri": first_values.get("warc-target-uri", "").strip("<>") or None,
        "date": first_values.get("warc-date"),
        "concurrent_to": header.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
        "first_line": first_line,
        "fields": [(name, ", ".join(values)) for name, values in fields.items()],
        "payload_bytes": len(payload) if has_payload else None,
        "payload_sha256": hashlib.sha256(payload).hexdigest() if has_payload else None,
        "payload": payload if has_payload and with_payloads else None,
    }
