"""A read-only lookup table from 64-bit hashes to rows of counts, in sorted memory-mapped arrays.

Hashes are partitioned into shards, one file each. Within a shard, a bucket directory indexes the
leading bits, so only the next 32 or 64 are stored. Most rows of counts occur many times, so they
are dictionary-encoded. As a result, an entry takes 5 to 7 bytes.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kickstand.llm.arrays import (
    lengths_to_bounds,
    chain,
    distinct,
    downcast_integers,
    approx_argsort,
    to_lists,
)
from kickstand.llm.storage import new_file

# With 32 stored bits, the false positive rate for missing keys is about this value / 2^32.
_KEYS_PER_BUCKET = 16


def group_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by shard, and the bounds of each shard."""
    shard_ids = keys % np.uint64(num_shards)
    return approx_argsort(shard_ids), lengths_to_bounds(
        np.bincount(shard_ids.view(np.int64), minlength=num_shards)
    )


def shard_path(table_dir: str, shard_id: int) -> str:
    """Return the path of a shard file in a table directory."""
    return f"{table_dir}/{shard_id:08d}.arrow"


def write_shard(
    path: str, keys: np.ndarray, columns: Sequence[np.ndarray], key_bits: int
) -> None:
    """Write keys and their count columns to a shard file. Keys must be unique and ascending."""
    bucket_bits = max(len(keys) // _KEYS_PER_BUCKET, 1).bit_length()
    buckets = (keys >> (64 - bucket_bits)).view(np.int64)
    unique_indices, codes = distinct(
        reduce(chain, columns, np.zeros(len(keys), np.uint64))
    )
    arrays = {
        "directory": downcast_integers(
            np.searchsorted(buckets, np.arange(2**bucket_bits + 1))
        ),
        "tails": _tails(keys, bucket_bits, np.dtype(f"uint{key_bits}")),
        "codes": downcast_integers(codes),
        **{
            f"counts_{index}": downcast_integers(column[unique_indices])
            for index, column in enumerate(columns)
        },
    }
    batch = pa.record_batch(
        {name: to_lists(array, [0, len(array)]) for name, array in arrays.items()}
    )
    with new_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)


class Shard:
    """The arrays of a single shard. These are zero-copy views if the file is memory-mapped."""

    def __init__(self, file: pa.NativeFile):
        with file:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0)
            ]
        self._directory, self._tails, self._codes, *self._columns = arrays
        self._bits = len(self._directory).bit_length() - 1
        self.width = len(self._columns)

    def column(self, index: int) -> np.ndarray:
        """Return the decoded count column at `index`, with one value per key."""
        return self._columns[index][self._codes]

    def look_up(self, keys: np.ndarray) -> list[np.ndarray]:
        """Return the counts for `keys`, one array per column. Missing keys get zeros."""
        if not len(self._tails):
            return [np.zeros(len(keys), np.uint8)] * self.width
        buckets = (keys >> (64 - self._bits)).view(np.int64)
        first = positions = self._directory.take(buckets).astype(np.int64)
        last = self._directory.take(buckets + 1).astype(np.int64) - 1
        query_tails = _tails(keys, self._bits, self._tails.dtype)
        for level in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probes = np.minimum(positions + (1 << level), last)
            positions = positions + (probes - positions) * (
                self._tails.take(probes, mode="clip") <= query_tails
            )
        is_present = (first <= last) & (
            self._tails.take(positions, mode="clip") == query_tails
        )
        codes = self._codes.take(positions, mode="clip").astype(np.int64)
        return [column.take(codes) * is_present for column in self._columns]


class MappedTable:
    """Memory-maps all shards in a local directory. Workers on the same host share the pages."""

    def __init__(self, table_dir: str, num_shards: int):
        self._shards = [
            Shard(pa.memory_map(shard_path(table_dir, shard_id)))
            for shard_id in range(num_shards)
        ]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts as an array of shape (columns, keys). Missing keys get zeros."""
        unique_indices, inverse_indices = distinct(keys)
        order, bounds = group_by_shard(keys[unique_indices], len(self._shards))
        query_keys = keys[unique_indices[order]]
        counts = np.empty((self._shards[0].width, len(query_keys)), np.int64)
        for shard, (start, end) in zip(self._shards, pairwise(bounds.tolist())):
            if start < end:
                counts[:, start:end] = shard.look_up(query_keys[start:end])
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        return counts.take(positions[inverse_indices], axis=1)


def _tails(keys: np.ndarray, bucket_bits: int, dtype: np.dtype) -> np.ndarray:
    return (keys << bucket_bits >> (64 - 8 * dtype.itemsize)).astype(dtype)
