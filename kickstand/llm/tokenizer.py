"""Batch text encoding from a tokenizer file, with a cache to avoid re-tokenizing words."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kickstand.llm.arrays import lengths_to_bounds, concat_ranges, to_lists
from kickstand.llm.tasks import ship_package
from kickstand.llm.words import split_words

# Each worker's word cache uses 4 bytes per slot, 12 per word and 2 or 4 per token ID.
_SLOT_BITS = 22
_REMEMBERED_IDS = 2**24

_WORDS_PER_CALL = 512


def word_bpe_path(folder: str | None = None) -> str:
    """Return the path of the BPE vocabulary with end-of-word markers in `folder` or TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Produces the same IDs as `tokenizers`, without special tokens, truncation or padding.

    A tokenizer that drops whitespace encodes each word independently, and words repeat often in a
    corpus. For these tokenizers, token IDs are stored in a bounded cache keyed by 64-bit word
    hash. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._drops_white_space = all(
            self._whole(f"{space}It's{space}2{space}!{space}")
            == self._whole("It's") + self._whole("2") + self._whole("!")
            for space in [*" \t\n\v\f\r", "  \n\n"]
        )
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text bounds, appending `end_id` to each text if given."""
        ids, bounds = (
            self._by_word(texts) if self._drops_white_space else self._by_text(texts)
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode token IDs into texts, keeping special tokens."""
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_lists(self._tokens.take(ids), bounds), " ")
        sequences = np.split(ids, bounds[1:-1])
        texts = [
            self._tokenizer.decode(seq.tolist(), skip_special_tokens=False)
            for seq in sequences
        ]
        return pa.array(texts, pa.string())

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sequences = [self._whole(text) for text in texts.to_pylist()]
        return np.fromiter(chain(*sequences), self.dtype), lengths_to_bounds(
            [len(seq) for seq in sequences]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._known > len(self._slots)
            or self._bounds[self._known] > _REMEMBERED_IDS
        ):
            self._forget()
        words = split_words(texts)
        hashes = words.hashes()
        entries = self._slots.take(_slot(hashes)).astype(np.int64)
        cache_misses = np.flatnonzero(self._hashes.take(entries) != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_entries = self._learn(
            words.spelled(cache_misses[first_indices]), new_hashes
        )
        self._slots[_slot(new_hashes)] = new_entries
        entries[cache_misses] = new_entries[inverse]
        starts = self._bounds.take(entries).astype(np.int64)
        lengths = self._bounds.take(entries + 1) - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """Tokenize the words, cache their hashes and IDs, and return the new entry indices."""
        ids, lengths = [], []
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        first_entry = self._known
        n_cached_ids = int(self._bounds[self._known])
        self._hashes = _append_to_buffer(self._hashes, first_entry, hashes)
        self._bounds = _append_to_buffer(
            self._bounds, first_entry, n_cached_ids + lengths_to_bounds(lengths)
        )
        self._ids = _append_to_buffer(self._ids, n_cached_ids, ids)
        self._known += len(words)
        return np.arange(first_entry, self._known)

    def _forget(self) -> None:
        """Reset the cache to just entry 0, an empty sentinel that all free slots point to."""
        self._slots = np.zeros(2**_SLOT_BITS, np.uint32)
        self._hashes, self._bounds = np.zeros(1, np.uint64), np.zeros(2, np.uint32)
        self._ids = np.zeros(0, self.dtype)
        self._known = 1


def _append_to_buffer(
    buffer: np.ndarray, offset: int, values: np.ndarray | list[int]
) -> np.ndarray:
    """Write `values` at `offset` and return the buffer, reallocating it if they do not fit."""
    end = offset + len(values)
    if end > len(buffer):
        old_buffer = buffer
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:offset] = old_buffer[:offset]
    buffer[offset:end] = values
    return buffer


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class SharedTokenizer:
    """Broadcasts a tokenizer file so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, whose word cache is reused across tasks."""
        return _get_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
