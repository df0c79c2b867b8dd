"""BPE encoding that tokenizes repeated passages once and reuses the result across documents.

Texts are split into content-defined chunks. Each duplicate chunk is encoded from one document, and
its token ids are joined to every document that contains it. Each document then encodes only its
remaining text and the chunk boundaries. Texts are shuffled once, compressed; for non-shared
chunks, only digests are shuffled.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.arrays import lengths_to_bounds, from_lists, to_binary, to_lists
from kickstand.llm.chunking import Chunk, find_chunk_spans, stitch_encodings
from kickstand.llm.joins import salted_join
from kickstand.llm.tasks import map_chunks, select_clean_text
from kickstand.llm.tokenizer import SharedTokenizer
from kickstand.sources.scratch import materialize

MEAN_CHUNK_SIZE = 1024

_CHUNKS_SCHEMA = "key binary, digest binary, start int, end int"
_COMPRESSED_SCHEMA = "key binary not null, doc_id long, packed binary, size long"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, n_reused long"
_DIGESTS_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_reused long"

# Shorter chunks have little left to reuse once their margins are re-encoded.
_MIN_REUSED_CHUNK_SIZE = 128


def encode_documents(
    documents: DataFrame, tokenizer: SharedTokenizer, mean_chunk: int = MEAN_CHUNK_SIZE
) -> DataFrame:
    """Tokenize documents into `doc_id`, `ids` and `n_reused` (tokens taken from shared chunks).

    The ids are identical to encoding each full text on its own, without adding special tokens.
    Null or empty text yields no ids. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    texts_with_chunks = _with_shared_chunks(documents, tokenizer, mean_chunk)
    return map_chunks(
        texts_with_chunks, partial(_encode_texts, tokenizer), _ENCODED_SCHEMA, by="size"
    )


def compute_round_trip_digests(
    documents: DataFrame, tokenizer: SharedTokenizer, mean_chunk: int = MEAN_CHUNK_SIZE
) -> DataFrame:
    """Encode as in `encode_documents`, then decode and return digests for external verification.

    `ids_sha256` is the hash of the space-separated decimal ids, and `decoded_sha256` is the hash
    of the decoded text in UTF-8.
    """

    def round_trip(portion: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_digests(tokenizer, _encode_texts(tokenizer, portion))

    texts_with_chunks = _with_shared_chunks(documents, tokenizer, mean_chunk)
    return map_chunks(texts_with_chunks, round_trip, _DIGESTS_SCHEMA, by="size")


def decode_ids(ids: Column, tokenizer: SharedTokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens. Null is treated as empty."""

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return tokenizer.encoder().decode(*from_lists(id_lists))

    return decoded(ids)


def _with_shared_chunks(
    documents: DataFrame, tokenizer: SharedTokenizer, mean_chunk: int
) -> DataFrame:
    """Return each compressed text with a `chunks` column of its pre-encoded shared chunks."""
    texts = select_clean_text(documents)
    chunks = materialize(
        map_chunks(texts, partial(_list_chunks, mean_chunk), _CHUNKS_SCHEMA), "chunks"
    )
    compressed_texts = map_chunks(
        texts, _compress_texts, _COMPRESSED_SCHEMA
    ).repartition("key")

    first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
    shared_chunks = (
        chunks.groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    chunks_to_encode = shared_chunks.groupBy("first.key").agg(
        F.collect_list(F.struct("digest", "first.start", "first.end")).alias("chunks")
    )
    encoded_chunks = map_chunks(
        compressed_texts.join(chunks_to_encode, "key"),
        partial(_encode_chunks, tokenizer),
        "digest binary, ids binary",
        by="size",
    )

    occurrences = salted_join(chunks, encoded_chunks, "digest")
    chunks_by_doc = occurrences.groupBy("key").agg(
        F.collect_list(F.struct(*Chunk._fields)).alias("chunks")
    )
    return compressed_texts.join(chunks_by_doc, "key", "left")


def _compute_digests(
    tokenizer: SharedTokenizer, encoded: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = from_lists(encoded["ids"])
    id_strings = pc.binary_join(to_lists(pa.array(ids).cast(pa.string()), bounds), " ")
    return pa.record_batch(
        {
            "doc_id": encoded["doc_id"],
            "n_tokens": np.diff(bounds),
            "ids_sha256": _sha256(id_strings),
            "decoded_sha256": _sha256(tokenizer.encoder().decode(ids, bounds)),
            "n_reused": encoded["n_reused"],
        }
    )


def _sha256(texts: pa.Array) -> list[str]:
    return [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]


def _compute_row_keys(portion: pa.RecordBatch) -> list[bytes]:
    """Hash id and text into a join key. Equal keys imply equal text, even for null or duplicate ids."""
    rows = zip(
        portion["doc_id"].to_pylist(), portion["text"].cast(pa.binary()).to_pylist()
    )
    return [
        xxhash.xxh3_128_digest(f"{doc_id} ".encode() + text) for doc_id, text in rows
    ]


def _list_chunks(mean_chunk: int, portion: pa.RecordBatch) -> pa.RecordBatch:
    texts = portion["text"].to_pylist()
    keys = _compute_row_keys(portion)
    chunks = [
        (keys[row], xxhash.xxh3_128_digest(texts[row][start:end].encode()), start, end)
        for row, start, end in find_chunk_spans(texts, mean_chunk)
        if end - start >= _MIN_REUSED_CHUNK_SIZE
    ]
    fields = {
        "key": pa.binary(),
        "digest": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(chunks, pa.struct(fields)))


def _compress_texts(portion: pa.RecordBatch) -> pa.RecordBatch:
    texts = portion["text"].cast(pa.binary()).to_pylist()
    return pa.record_batch(
        {
            "key": _compute_row_keys(portion),
            "doc_id": portion["doc_id"],
            "packed": list(map(zstandard.ZstdCompressor().compress, texts)),
            "size": list(map(len, texts)),
        }
    )


def _unpack(portion: pa.RecordBatch) -> list[str]:
    decompressor = zstandard.ZstdDecompressor()
    return [
        decompressor.decompress(compressed).decode()
        for compressed in portion["packed"].to_pylist()
    ]


def _encode_chunks(
    tokenizer: SharedTokenizer, portion: pa.RecordBatch
) -> pa.RecordBatch:
    text_by_digest = {
        chunk["digest"]: text[chunk["start"] : chunk["end"]]
        for text, chunks in zip(_unpack(portion), portion["chunks"].to_pylist())
        for chunk in chunks
    }
    ids = to_binary(
        *tokenizer.encoder().encode(pa.array(text_by_digest.values(), pa.string()))
    )
    return pa.record_batch({"digest": list(text_by_digest), "ids": ids})


def _encode_texts(
    tokenizer: SharedTokenizer, portion: pa.RecordBatch
) -> pa.RecordBatch:
    encoder = tokenizer.encoder()
    chunks_by_doc = portion["chunks"].to_pylist()
    chunks = [
        sorted({Chunk(**chunk) for chunk in doc_chunks or ()})
        for doc_chunks in chunks_by_doc
    ]
    results = stitch_encodings(encoder, _unpack(portion), chunks)
    ids = np.frombuffer(b"".join(result.ids for result in results), encoder.dtype)
    bounds = lengths_to_bounds([len(result.ids) for result in results]) // ids.itemsize
    return pa.record_batch(
        {
            "doc_id": portion["doc_id"],
            "ids": to_lists(ids.astype(np.int32), bounds),
            "n_reused": [result.reused // ids.itemsize for result in results],
        }
    )
