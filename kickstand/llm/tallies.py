"""Distributed aggregation of n-gram counts.

A corpus has nearly as many distinct n-grams as words, and a Spark row per n-gram would be several
times the size of its text. Tasks therefore pre-aggregate map-side and shuffle one compressed
columnar block per shard. Sharding on the full n-gram hash avoids skew from frequent words or
contexts.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    lengths_to_bounds,
    chain,
    downcast_integers,
    approx_argsort,
    argsort_with_run_bounds,
)
from kickstand.llm.hash_arrays import group_by_shard
from kickstand.llm.tasks import group_by_partition_id

BLOCK_SCHEMA = "shard long, block binary"

# Favor entropy coding: word IDs have a skewed byte distribution but no long repeats, and short
# matches cost more than they save.
_ENTROPY_CODING = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=8
)


class Tally(NamedTuple):
    """Columnar n-gram counts: one word ID column per n-gram position, plus count columns."""

    grams: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def keys(self) -> np.ndarray:
        """Return the hash of each n-gram."""
        return reduce(chain, self.grams, np.zeros(1, np.uint64))

    def take(self, indices: np.ndarray) -> "Tally":
        """Return the rows at the given indices."""
        return Tally(
            *([column.take(indices) for column in columns] for columns in self)
        )

    def summed(self) -> "Tally":
        """Sum counts by n-gram, returning one row per n-gram in ascending hash order."""
        order, run_bounds = argsort_with_run_bounds(self.keys())
        unique_indices = order.take(run_bounds[:-1])

        def sum_by_key(column: np.ndarray) -> np.ndarray:
            if not column.any():
                return np.zeros(len(unique_indices), np.uint8)
            return downcast_integers(
                np.diff(lengths_to_bounds(column.take(order)).take(run_bounds))
            )

        return Tally(
            [column.take(unique_indices) for column in self.grams],
            [*map(sum_by_key, self.counts)],
        )


def partition_counts(tally: Tally, num_shards: int) -> pa.RecordBatch:
    """Aggregate a tally and return one compressed `BLOCK_SCHEMA` row per non-empty shard."""
    tally = tally.summed()
    # Sort by the leading word IDs so that adjacent rows are similar and compress well.
    sort_key = tally.grams[0].astype(np.uint64)
    for second_ids in tally.grams[1:2]:
        sort_key = sort_key << int(second_ids.max(initial=0)).bit_length() | second_ids
    word_order = approx_argsort(sort_key)
    shard_order, bounds = group_by_shard(tally.keys().take(word_order), num_shards)
    grams, counts = tally.take(word_order.take(shard_order))
    columns = [*grams, *counts]
    compressor = zstandard.ZstdCompressor(compression_params=_ENTROPY_CODING)
    nonempty_shards = np.flatnonzero(np.diff(bounds))
    blocks = [
        _compress_columns([c[bounds[n] : bounds[n + 1]] for c in columns], compressor)
        for n in nonempty_shards
    ]
    return pa.record_batch(
        {"shard": nonempty_shards, "block": pa.array(blocks, pa.binary())}
    )


def sum_shards(
    blocks: DataFrame,
    num_shards: int,
    shape: tuple[int, int],
    process_shard: Callable[[int, Tally], Iterable[Tally]],
) -> DataFrame:
    """Aggregate each shard, pass it to `process_shard` and reshard the returned tallies.

    `process_shard` is also called for empty shards. `shape` is the number of word ID columns and
    the number of count columns in the blocks.
    """
    num_word_cols, num_count_cols = shape

    def reduce_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = [[np.zeros(0, np.uint8)] * (num_word_cols + num_count_cols)]
        for batch in batches:
            parts += map(_unpack, batch["block"].drop_null().to_pylist())
        columns = [np.concatenate(column) for column in zip(*parts)]
        total = Tally(columns[:num_word_cols], columns[num_word_cols:]).summed()
        del parts, columns
        for tally in process_shard(key[0].as_py(), total):
            yield partition_counts(tally, num_shards)

    placeholders = blocks.sparkSession.range(num_shards).select(
        "id", F.lit(None).cast("binary")
    )
    return group_by_partition_id(
        blocks.union(placeholders), "shard", num_shards
    ).applyInArrow(reduce_shard, BLOCK_SCHEMA)


def _compress_columns(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize columns as a header of byte widths followed by compressed byte planes.

    The first column is delta-encoded, and each byte plane is entropy-coded separately.
    """
    deltas = np.diff(columns[0].astype(np.uint64), prepend=np.uint64(0))
    columns = [downcast_integers(column) for column in (deltas, *columns[1:])]
    stream = compressor.compressobj()
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(stream.compress(plane.copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _unpack(block: bytes) -> list[np.ndarray]:
    widths = block[1 : 1 + block[0]]
    compressed = block[1 + block[0] :]
    content = zstandard.ZstdDecompressor().decompressobj().decompress(compressed)
    planes = np.frombuffer(content, np.uint8).reshape(sum(widths), -1)
    deltas, *other_columns = (
        np.column_stack(planes[start:end]).view(f"<u{end - start}").ravel()
        for start, end in pairwise(lengths_to_bounds(list(widths)))
    )
    return [downcast_integers(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
