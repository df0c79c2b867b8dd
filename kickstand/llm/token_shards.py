"""Token ID storage with random access: read any document without decompressing the others.

A corpus is a directory of shards sorted by ascending doc_id, plus a Parquet `manifest` that lists
the shards and is written last. Each shard is a seekable Zstandard file with one frame of
little-endian token IDs per document. Its metadata stores the token ID width and each frame's doc_id.
"""

import struct
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.llm.arrays import lengths_to_bounds, find_run_bounds, to_binary
from kickstand.llm.seekable import FrameReader, FrameWriter
from kickstand.llm.storage import create_output_dir, new_file, open_file
from kickstand.llm.tasks import split_batches, ship_package, select_clean_text
from kickstand.llm.tokenizer import SharedTokenizer
from kickstand.sources import files

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Bytes per token ID and the number of null doc_ids. The non-null doc_ids follow the header.
_METADATA_HEADER = struct.Struct("<QQ")

_BYTES_PER_BATCH = 4 * 2**20


def write_shards(
    documents_df: DataFrame, path: str, tokenizer_path: str, end_id: int, level: int = 3
) -> None:
    """Tokenize each text in full, append `end_id` and write the IDs to a new or empty directory.

    Each shuffle partition becomes a shard. A null or empty text is encoded as just `end_id`. Null
    doc_ids sort first; rows with duplicate doc_ids are all kept, ordered by text hash. Empty input
    produces a corpus with no shards. Columns other than `doc_id` and `text` are ignored.
    """
    spark = documents_df.sparkSession
    ship_package(spark)
    folder = create_output_dir(spark, path)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    order_cols = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_clean_text(documents_df)
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    manifest_df = sorted_df.mapInArrow(
        partial(_write_shard, folder, tokenizer, end_id, level), _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as `doc_id`, `start`, `n_tokens` and `ids` (4 bytes per token).

    `start` is the document's token offset in the corpus. A frame checksum mismatch fails the job.
    """
    ship_package(spark)
    manifest_df = _read_manifest(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard["path"], shard["start"])

    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def fetch_documents(doc_ids_df: DataFrame, path: str) -> DataFrame:
    """Like `read_shards`, but read and decompress only the documents listed in `doc_ids_df`.

    Requested doc_ids are deduplicated. Null and unknown doc_ids are ignored.
    """
    spark = doc_ids_df.sparkSession
    ship_package(spark)
    manifest_df = (
        _read_manifest(spark, path).dropna(subset="first_doc_id").orderBy("file")
    )
    broadcast_manifest = spark.sparkContext.broadcast(manifest_df.toArrow())

    @F.arrow_udf("array<bigint>")
    def find_shard_indices(doc_ids: pa.Array) -> pa.Array:
        starts = np.searchsorted(
            broadcast_manifest.value["last_doc_id"], doc_ids, "left"
        )
        ends = np.searchsorted(
            broadcast_manifest.value["first_doc_id"], doc_ids, "right"
        )
        return pa.array(map(np.arange, starts, ends), pa.list_(pa.int64()))

    def read_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = broadcast_manifest.value.slice(key[0].as_py(), 1).to_pylist()[0]
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in batches])
        yield from _read_shard(shard["path"], shard["start"], doc_ids)

    requests_df = doc_ids_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    shard_requests_df = requests_df.withColumn(
        "shard", F.explode(find_shard_indices("doc_id"))
    )
    return shard_requests_df.groupBy("shard").applyInArrow(read_group, _DOCUMENT_SCHEMA)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, adding each shard's `path` and `start` token offset in the corpus."""
    folder = files.qualify_path(spark, path)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    return manifest_df.withColumns(
        {"path": F.concat(F.lit(f"{folder}/"), "file"), "start": token_offset}
    )


def _write_shard(
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encoder = tokenizer.encoder()
    filename = f"part-{TaskContext.get().partitionId():08d}.ids.zst"
    doc_ids, n_documents, n_tokens = array("q"), 0, 0
    with new_file(f"{folder}/{filename}") as stream:
        writer = FrameWriter(stream, level)
        for chunk in chain([first_chunk], chunks):
            token_ids, bounds = encoder.encode(chunk["text"], end_id)
            for start, end in pairwise(bounds.tolist()):
                writer.add(token_ids[start:end].tobytes())
            doc_ids.extend(chunk["doc_id"].drop_null().to_pylist())
            n_documents += len(chunk)
            n_tokens += len(token_ids)
        header = _METADATA_HEADER.pack(
            encoder.dtype.itemsize, n_documents - len(doc_ids)
        )
        writer.finish(header + np.array(doc_ids, "<i8").tobytes())
    yield pa.record_batch(
        {
            "file": [filename],
            "first_doc_id": pa.array([min(doc_ids, default=None)], pa.int64()),
            "last_doc_id": pa.array([max(doc_ids, default=None)], pa.int64()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(
    path: str, token_offset: int, requested_doc_ids: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        reader = FrameReader(file)
        metadata = reader.note()
        bytes_per_token, null_count = _METADATA_HEADER.unpack_from(metadata)
        non_null_doc_ids = pa.array(
            np.frombuffer(metadata, "<i8", offset=_METADATA_HEADER.size)
        )
        doc_ids = pa.concat_arrays([pa.nulls(null_count, pa.int64()), non_null_doc_ids])
        frame_indices = np.arange(len(doc_ids))
        if requested_doc_ids is not None:
            frame_indices = np.flatnonzero(pc.is_in(doc_ids, requested_doc_ids))
        sizes = np.diff(reader.content_bounds)
        for start, end in pairwise(
            find_run_bounds(
                lengths_to_bounds(sizes[frame_indices])[:-1] // _BYTES_PER_BATCH
            )
        ):
            batch_frames = frame_indices[start:end]
            token_ids = np.frombuffer(
                b"".join(map(reader.frame, batch_frames.tolist())),
                f"<u{bytes_per_token}",
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(batch_frames),
                    "start": token_offset
                    + reader.content_bounds[batch_frames] // bytes_per_token,
                    "n_tokens": sizes[batch_frames] // bytes_per_token,
                    "ids": to_binary(
                        token_ids.astype("<u4"),
                        lengths_to_bounds(sizes[batch_frames] // bytes_per_token),
                    ),
                }
            )
