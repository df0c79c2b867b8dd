"""Hashes and ragged arrays in numpy, for the work inside a task.

A ragged array is a flat array of values with `bounds`: row i is values[bounds[i]:bounds[i + 1]].
"""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_CACHE_BLOCK_SIZE = 2**14


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, with the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    for start in range(0, len(mixed), _CACHE_BLOCK_SIZE):
        bits = mixed[start : start + _CACHE_BLOCK_SIZE]
        bits += _GOLDEN_RATIO
        bits ^= bits >> 30
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> 27
        bits *= np.uint64(0x94D049BB133111EB)
        bits ^= bits >> 31
    return mixed


def chain(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences after one more value has been appended to each."""
    return mix64(
        hashes * _GOLDEN_RATIO + np.asarray(values).astype(np.uint64, copy=False)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end], taking the bytes eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(eight_from[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    parts = eight_from[starts[span] + skipped]
    parts &= _BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    hashes[long] += row_sums(chain(mix64(parts), skipped), lengths_to_bounds(further))
    return chain(hashes, lengths)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of rows of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=bounds[1:])
    return bounds


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """An order that sorts integers from 0 upwards by at least their 32 leading bits.

    Sorting numbers whose last bits hold their place is several times as fast as `np.argsort`.
    """
    places = np.uint64(2 ** len(values).bit_length() - 1)
    packed = values.astype(np.uint64)
    packed <<= 64 - int(values.max(initial=1)).bit_length()
    packed &= ~places
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= places
    return packed.view(np.int64)


def argsort_with_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts integers from 0 upwards, and the bounds of equal ones in that order."""
    order = approx_argsort(values)
    ordered = values.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        corrections = np.argsort(ordered, kind="stable")
        order = order[corrections]
        ordered = ordered[corrections]
    return order, find_run_bounds(ordered)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct value, in ascending order, and each value's rank among them."""
    order, runs = argsort_with_run_bounds(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = bounds_to_row_indices(runs)
    return order[runs[:-1]], ranks


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row to which each value belongs."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """range(start, start + length) for each pair, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Integers from 0 upwards in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of lists of numbers as a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """A ragged array as an Arrow column that holds each row's bytes."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of texts or binaries without nulls as a ragged array of bytes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
