"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kickstand.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    hash_spans,
    to_binary,
)


@dataclass(frozen=True)
class Words:
    """The words in a text column, represented as spans of its UTF-8 bytes."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], lengths)]
        words = to_binary(word_bytes, lengths_to_bounds(lengths)).to_numpy(
            zero_copy_only=False
        )
        return [word.decode(errors="replace") for word in words]


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> Words:
    """Split texts into runs of bytes that satisfy `is_word_byte`. Null texts produce no words."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded_texts = pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    data, text_bounds = from_binary(padded_texts)
    word_boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(
        data, text_bounds[:-1], starts, ends, np.searchsorted(starts, text_bounds)
    )
