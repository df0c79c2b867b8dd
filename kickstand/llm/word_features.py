"""Word features for language identification: affixes, n-grams and lexicon entries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
)
from kickstand.llm.tasks import CHUNK_BYTES, split_batches, ship_package
from kickstand.llm.words import Words, split_words
from kickstand.sources.scratch import temporarily

FEATURE_BITS = 18

_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (1, 2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limits label leakage: a rarer word's entry would come mostly from the text being trained on.
_MIN_WORD_COUNT = 3
_DOMINANCE_BANDS = 4


def split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on digits, ASCII punctuation and whitespace."""

    def is_letter(data: np.ndarray) -> np.ndarray:
        return ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)

    return split_words(pc.utf8_lower(texts), is_letter)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, with each word's dominant language and dominance band."""

    hashes: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 if it is not in the lexicon."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint32)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.entries[indices] * (self.hashes[indices] == hashes)


def build_lexicon(labelled_df: DataFrame, max_words: int) -> Lexicon:
    """Count words by `label` and keep those with a relative frequency of at least 1/max_words.

    At most `max_words` words qualify per language, which bounds the data collected to the driver.
    """
    ship_package(labelled_df.sparkSession)
    partial_counts_df = labelled_df.select("label", "text").mapInArrow(
        _count, "label long, word long, n long"
    )
    with temporarily(
        partial_counts_df.groupBy("label", "word").agg(F.sum("n").alias("n"))
    ) as counts_df:
        totals_df = F.broadcast(
            counts_df.groupBy("label").agg(F.sum("n").alias("total"))
        )
        rates_df = counts_df.join(totals_df, "label").withColumn(
            "rate", F.col("n") / F.col("total")
        )
        frequent_df = rates_df.filter(
            (F.col("rate") * max_words >= 1) & (F.col("n") >= _MIN_WORD_COUNT)
        )
        dominant_label = F.max(F.struct("rate", "label"))["label"]
        dominance_band = F.floor(F.max("rate") / F.sum("rate") * (_DOMINANCE_BANDS - 1))
        entry = 1 + dominant_label * _DOMINANCE_BANDS + dominance_band
        lexicon_table = frequent_df.groupBy("word").agg(entry.alias("entry")).toArrow()
    hashes = lexicon_table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(
        hashes[order], lexicon_table["entry"].to_numpy()[order].astype(np.uint32)
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=16 * CHUNK_BYTES):
        for label in pc.unique(batch["label"]).to_pylist():
            label_chunks = split_batches(
                [batch.filter(pc.equal(batch["label"], label))]
            )
            hashes = np.concatenate(
                [
                    split_alphabetic_words(chunk["text"]).hashes()
                    for chunk in label_chunks
                ]
            )
            unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {
                    "label": np.full(len(unique_hashes), label),
                    "word": unique_hashes,
                    "n": counts,
                }
            )


class Features:
    """Hashed word-level and byte-level features for the selected words."""

    def __init__(self, words: Words, word_indices: np.ndarray, entries: np.ndarray):
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        padded = np.concatenate([words.data, np.zeros(4, np.uint8)])
        byte_windows = np.ndarray(len(words.data) + 1, "<u4", padded, strides=1)
        self._bounds = lengths_to_bounds(ends - starts)
        byte_offsets = concat_ranges(starts, ends - starts)
        overrun_bytes = np.maximum(byte_offsets + 4 - np.repeat(ends, ends - starts), 0)
        masked_windows = byte_windows[byte_offsets] & np.uint32(0xFFFFFFFF) >> (
            8 * overrun_bytes
        ).astype(np.uint32)

        word_starts = self._bounds[:-1]
        word_ends = self._bounds[1:]
        ngrams = [masked_windows & np.uint32(256**n - 1) for n in _NGRAM_BYTES]
        prefixes = [
            masked_windows[word_starts] & np.uint32(256**n - 1) for n in _AFFIX_BYTES
        ]
        suffixes = [
            masked_windows[np.maximum(word_ends - n, word_starts)] for n in _AFFIX_BYTES
        ]
        slots = [
            _slots(*feature)
            for feature in enumerate([*ngrams, *prefixes, *suffixes, entries])
        ]
        self._of_bytes = slots[: len(ngrams)]
        self._of_words = slots[len(ngrams) :]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each word by summing the weight rows of its features."""
        byte_scores = sum(weights.take(slots, axis=0) for slots in self._of_bytes)
        word_scores = sum(weights.take(slots, axis=0) for slots in self._of_words)
        return word_scores + row_sums(byte_scores, self._bounds)

    def gradient(self, score_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through `scores`, returning the affected weight row indices and gradients."""
        word_indices = [bounds_to_row_indices(self._bounds)] * len(self._of_bytes)
        word_indices = np.concatenate(
            word_indices + [np.arange(len(score_grads))] * len(self._of_words)
        )
        slots = np.concatenate(self._of_bytes + self._of_words)
        rows, inverse = np.unique(slots, return_inverse=True)
        return rows, np.column_stack(
            [
                np.bincount(inverse, label_grad[word_indices])
                for label_grad in score_grads.T
            ]
        )


def _slots(feature_type: int, values: np.ndarray) -> np.ndarray:
    """Hash feature values to weight row indices, using the feature type as the seed."""
    hashes = values * _HASH_MULTIPLIER + np.uint32(feature_type)
    hashes ^= hashes >> 15
    return (hashes * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)).astype(np.intp)
