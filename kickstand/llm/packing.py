"""Sequence packing that places similar documents next to each other in the training data.

Each document's tokens are hashed into a vector and projected to a low-dimensional space. Documents
are sorted along a Hilbert curve through that space, concatenated, and split into fixed-length
sequences. No pairwise comparisons are needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
    to_binary,
)
from kickstand.llm.hilbert import hilbert_keys
from kickstand.llm.tasks import map_chunks, select_clean_text
from kickstand.llm.tokenizer import SharedTokenizer
from kickstand.sources.scratch import materialize, create_scratch_dir

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)

# With this scale factor, the logistic function approximates the standard normal CDF.
_NORMAL_CDF_LOGISTIC_SCALE = 1.702


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 6,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece in each sequence.

    Each row has the `doc_id`, the piece's `start` in the document, its `length` and `ids` (4 bytes
    each, little-endian), `doc_tokens` (document length including `end_id`), a zero-based
    `sequence_id`, the piece's `offset` in that sequence and the document's `curve_key`. Only the
    last sequence may be incomplete.

    Null or empty text is encoded as just `end_id`; long texts span multiple sequences. Ties on the
    curve key are broken by doc_id, nulls first. Duplicate rows are all packed, other columns are
    ignored, and empty input produces empty output.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ValueError("A sequence needs a length, and the curve 1 to 31 dimensions.")
    spark = documents_df.sparkSession
    encode = partial(
        _encode_batch, SharedTokenizer(spark, tokenizer_path), end_id, dimensions
    )
    encoded_df = map_chunks(select_clean_text(documents_df), encode, _ENCODED_SCHEMA)
    encoded_df = encoded_df.withColumn("row", F.monotonically_increasing_id())
    encoded_path = f"{create_scratch_dir(spark, 'encoded')}/rows"
    encoded_df.write.parquet(encoded_path, compression="zstd")
    encoded_df = spark.read.schema(encoded_df.schema).parquet(encoded_path)
    positioned_df = encoded_df.join(_positions(encoded_df.drop("ids")), "row")
    return map_chunks(
        positioned_df,
        partial(_split_at_sequence_boundaries, sequence_length),
        _PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with padded `ids`, `n_tokens`, `doc_ids` and their `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def compute_curve_keys(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the Hilbert key of each document. Documents must be non-empty.

    Each token is weighted by 1 + log(count), and its hash determines its sign on each axis. These
    random projections of a unit vector are approximately normal, so the normal CDF spreads them
    evenly over the grid.
    """
    doc_token_keys = np.sort(bounds_to_row_indices(bounds) << 32 | ids)
    run_bounds = find_run_bounds(doc_token_keys)
    unique_keys = doc_token_keys[run_bounds[:-1]]
    weights = 1 + np.log(np.diff(run_bounds))
    doc_bounds = find_run_bounds(unique_keys >> 32)
    hashes = mix64(unique_keys & 0xFFFFFFFF).view(np.int64)
    projections = [
        row_sums(weights * (2 * (hashes >> axis & 1) - 1), doc_bounds)
        for axis in range(dimensions)
    ]
    points = np.array(projections) / np.sqrt(row_sums(weights**2, doc_bounds))
    cdf_values = 0.5 + 0.5 * np.tanh(points.T * _NORMAL_CDF_LOGISTIC_SCALE / 2)
    bits = min(63 // dimensions, 31)
    return hilbert_keys(np.minimum(cdf_values * 2**bits, 2**bits - 1), bits)


def _encode_batch(
    tokenizer: SharedTokenizer, end_id: int, dimensions: int, portion: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = tokenizer.encoder().encode(portion["text"], end_id)
    return pa.record_batch(
        {
            "doc_id": portion["doc_id"],
            "curve_key": compute_curve_keys(ids, bounds, dimensions),
            "doc_tokens": np.diff(bounds),
            "ids": to_binary(ids, bounds),
        }
    )


def _positions(doc_sizes_df: DataFrame) -> DataFrame:
    """Return the global `position` of the first token of each `row`, in Hilbert curve order.

    The range partitions are materialized before aggregation, since resampling could change their
    boundaries. Ids are part of the sort key, so a curve key shared by many duplicates is split
    across partitions.
    """
    sort_columns = ["curve_key", "doc_id", "doc_tokens", "row"]
    partitioned_df = doc_sizes_df.repartitionByRange(*sort_columns).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "curve")
    totals_df = partitioned_df.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    partition_offset = F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets_df = F.broadcast(
        totals_df.select("range", partition_offset.alias("earlier"))
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_columns)
    )
    position = F.col("earlier") + running_total - F.col("doc_tokens")
    return partitioned_df.join(offsets_df, "range").select(
        "row", position.alias("position")
    )


def _split_at_sequence_boundaries(
    sequence_length: int, portion: pa.RecordBatch
) -> pa.RecordBatch:
    doc_starts = portion["position"].to_numpy()
    doc_sizes = portion["doc_tokens"].to_numpy()
    data, _ = from_binary(portion["ids"])
    ids = data.view(f"<u{len(data) // doc_sizes.sum()}").astype("<u4")
    first = doc_starts // sequence_length
    last = (doc_starts + doc_sizes - 1) // sequence_length
    sequence_ids = concat_ranges(first, last - first + 1)
    rows = bounds_to_row_indices(lengths_to_bounds(last - first + 1))
    piece_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
    piece_ends = np.minimum(
        (doc_starts + doc_sizes)[rows], (sequence_ids + 1) * sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": portion["doc_id"].take(rows),
            "start": piece_starts - doc_starts[rows],
            "length": piece_ends - piece_starts,
            "ids": to_binary(ids, lengths_to_bounds(piece_ends - piece_starts)),
            "doc_tokens": doc_sizes[rows],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": portion["curve_key"].take(rows),
        }
    )
