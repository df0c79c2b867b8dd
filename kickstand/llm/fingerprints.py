"""Lempel-Ziv fingerprints: measure text similarity by the overlap of LZ phrase dictionaries.

Implements the Lempel-Ziv Jaccard similarity of E. Raff and C. Nicholas (2017). It operates on
bytes, so it needs no tokenization and works for any script, markup or source code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
    hash_spans,
    to_lists,
)
from kickstand.llm.tasks import split_batches, ship_package, select_clean_text

# The standard error of the Jaccard estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 128


def extract_lz_phrases(content: bytes) -> set[str]:
    """Split bytes into the shortest previously unseen phrases, with one character per byte."""
    phrases, phrase = set(), ""
    for byte in content.decode("latin-1"):
        phrase += byte
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 31-bit hashes of the full text's LZ phrases, in ascending order.

    If the text has fewer phrases, all hashes are returned. Null or empty text yields an empty array.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("array<int>")
    def smallest_phrase_hashes(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_compute_signatures(batch["text"], size) for batch in batches]
        )

    return smallest_phrase_hashes(F.ifnull(text, F.lit("")).cast("binary"))


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The smallest hashes of the union are a uniform sample of it. Two empty texts have similarity 1.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(sample, F.array_intersect(left, right))
    return F.ifnull(F.try_divide(F.size(intersection), F.size(sample)), F.lit(1.0))


def fingerprint_documents(
    documents: DataFrame, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, without a shuffle.

    Null and duplicate ids are preserved, and identical texts have identical fingerprints. Other
    columns are ignored, and empty input produces empty output.
    """
    signature = fingerprint(F.col("text"), size)
    return select_clean_text(documents).select("doc_id", signature.alias("fingerprint"))


def _compute_signatures(contents: pa.Array, size: int) -> pa.ListArray:
    phrases = [
        pa.array(extract_lz_phrases(content), pa.string())
        for content in contents.to_pylist()
    ]
    data, phrase_bounds = from_binary(pa.concat_arrays(phrases))
    hashes = (hash_spans(data, phrase_bounds[:-1], phrase_bounds[1:]) >> 33).view(
        np.int64
    )
    sorted_keys = np.sort(
        bounds_to_row_indices(lengths_to_bounds([len(row) for row in phrases])) << 31
        | hashes
    )
    distinct_keys = sorted_keys[find_run_bounds(sorted_keys)[:-1]]
    row_bounds = np.searchsorted(distinct_keys, np.arange(len(phrases) + 1) << 31)
    lengths = np.minimum(np.diff(row_bounds), size)
    min_hashes = distinct_keys[concat_ranges(row_bounds[:-1], lengths)] & 0x7FFFFFFF
    return to_lists(min_hashes.astype(np.int32), lengths_to_bounds(lengths))
