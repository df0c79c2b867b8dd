"""An interpolated modified Kneser-Ney language model (S. Chen and J. Goodman, 1998), unpruned.

Spark computes the counts and writes them to a directory as sorted hash arrays:

    vocabulary/   word -> id, count
    order-N/      n-gram -> count
    order-1.../   n-gram -> number of distinct preceding words, plus context statistics: the sum of
                  its continuations' counts, and how many of them have count 1, 2, and 3 or more
    summary/      count statistics for each table, written last

Each order takes one shuffle and passes its aggregated counts to the next lower order. Workers
memory-map the files and score texts without a shuffle.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an
end-of-sequence (EOS) token.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.arrays import chain, downcast_integers, row_sums
from kickstand.llm.hash_arrays import MappedTable, Shard, shard_path, write_shard
from kickstand.llm.storage import (
    create_output_dir,
    cache_locally,
    mounted_path,
    open_file,
)
from kickstand.llm.tallies import BLOCK_SCHEMA, Tally, partition_counts, sum_shards
from kickstand.llm.tasks import (
    map_chunks,
    estimate_num_partitions,
    split_batches,
    ship_package,
    shuffles_freed,
    select_clean_text,
)
from kickstand.llm.words import split_words
from kickstand.sources import files

_EOS_HASH = 0

# Word id 0 is reserved for out-of-vocabulary words, since lookups return zeros for missing keys.
_BEGIN, _FIRST_ID = 1, 2

_TOKENS_PER_BATCH = 1_500_000
_UNIGRAM_SMOOTHING = 0.1
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class CountStats(NamedTuple):
    """A table's number of nonzero counts, their sum, and how many equal 1, 2, 3 and 4."""

    entries: int
    total: int
    ones: int
    twos: int
    threes: int
    fours: int

    def discounts(self) -> np.ndarray:
        """Return discounts for counts 0, 1, 2 and 3+. Invalid estimates fall back to count / 2."""
        count_of_counts = [0, self.ones, self.twos, self.threes, self.fours]
        scale = self.ones / max(self.ones + 2 * self.twos, 1)
        estimates = {
            n: n - (n + 1) * scale * count_of_counts[n + 1] / max(count_of_counts[n], 1)
            for n in (1, 2, 3)
        }
        valid_estimates = {
            n: d for n, d in estimates.items() if count_of_counts[n] and 0 < d < n
        }
        return np.array([valid_estimates.get(n, n / 2) for n in range(4)])


@dataclass(frozen=True)
class _TableRef:
    """A reference to a stored table. Its path must be unique, as workers use it as a cache key."""

    folder: str
    shards: int

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        return _open_mapped_table(self).look_up(keys)


@lru_cache(maxsize=16)
def _open_mapped_table(table: _TableRef) -> MappedTable:
    """Memory-map a table. Unmounted storage cannot be mapped, so each executor downloads a copy."""
    local_dir = mounted_path(table.folder) or cache_locally(
        table.folder, SparkFiles.getRootDirectory()
    )
    return MappedTable(local_dir, table.shards)


class KneserNeyModel:
    """A model loaded from a directory written by `train_kneser_ney`."""

    def __init__(self, spark: SparkSession, path: str):
        model_dir = files.qualify_path(spark, path)
        rows = sorted(spark.read.parquet(f"{model_dir}/summary").collect())
        self._tables = [
            _TableRef(f"{model_dir}/{row.name}", row.shards) for row in rows
        ]
        self._totals = [
            CountStats(*(row[name] for name in CountStats._fields)) for row in rows
        ]
        self.order = len(rows) - 1
        self.vocabulary_size, self.train_tokens = self._totals[0][:2]

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Score the full text of each row, without a shuffle.

        Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `score` (log10 probability
        of the text) and per-token `perplexity`. `base_score` is the log10 probability under a
        unigram baseline with add-0.1 smoothing. Null or empty text is scored as a single EOS token.
        Null and duplicate ids are preserved, other columns are ignored, and empty input produces
        empty output.
        """
        scores_df = map_chunks(
            select_clean_text(documents_df), self._score, _SCORES_SCHEMA
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = _hash_tokens(batch["text"])
        ids, counts = self._tables[0].look_up(Tally([hashes], []).keys())
        smoothed_total = self.train_tokens + _UNIGRAM_SMOOTHING * (
            self.vocabulary_size + 1
        )
        padded_ids = _pad_with_bos(ids, bounds, self.order)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "n_known": row_sums(np.sign(counts), bounds),
                "base_score": row_sums(
                    np.log10((counts + _UNIGRAM_SMOOTHING) / smoothed_total), bounds
                ),
                "score": row_sums(
                    np.log10(self._probabilities(padded_ids)[padded_ids != _BEGIN]),
                    bounds,
                ),
            }
        )

    def _probabilities(self, padded_ids: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, interpolating up from a uniform base."""
        probs = np.full(len(padded_ids), 1 / (self.vocabulary_size + 1))
        keys = np.zeros(len(padded_ids), np.uint64)
        entries, total, ones, twos, *_ = self._totals[1]
        context_stats = np.array([[total], [ones], [twos], [entries - ones - twos]])
        for table, table_stats in zip(self._tables[1:], self._totals[1:]):
            keys = chain(np.roll(keys, 1), padded_ids)
            ngram_stats = table.look_up(keys)
            discounts = table_stats.discounts()
            counts = np.minimum(ngram_stats[0], context_stats[0])
            context_totals = context_stats[0]
            discounted = counts - discounts[np.minimum(counts, 3)]
            backoff_mass = discounts[1:] @ context_stats[1:]
            probs = np.where(
                context_totals > 0,
                (discounted + backoff_mass * probs) / np.maximum(context_totals, 1),
                probs,
            )
            context_stats = np.roll(ngram_stats[1:], 1, axis=1)
        return probs


def train_kneser_ney(
    documents_df: DataFrame,
    path: str,
    order: int = 3,
    shard_text_bytes: int = 8 * 2**20,
) -> KneserNeyModel:
    """Train a model on all n-grams of the full texts and write it to a new or empty directory.

    Creates one shard per `shard_text_bytes` of text; a task needs about 20 times that in memory.
    Duplicate rows are counted, and null text counts as a single EOS token. With empty input, every
    token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more.")
    spark = documents_df.sparkSession
    ship_package(spark)
    model_dir = create_output_dir(spark, path)
    texts_df = select_clean_text(documents_df).select("text")
    num_shards = estimate_num_partitions(texts_df, shard_text_bytes)
    run_id = uuid.uuid4().hex
    table_names = [
        f"vocabulary-{run_id}",
        *(f"order-{n + 1}-{run_id}" for n in range(order)),
    ]
    tables = [
        _TableRef(create_output_dir(spark, f"{model_dir}/{name}"), num_shards)
        for name in table_names
    ]

    with shuffles_freed(spark):
        word_counts_df = texts_df.mapInArrow(
            partial(_partition_word_counts, num_shards), BLOCK_SCHEMA
        )
        sum_shards(
            word_counts_df,
            num_shards,
            (1, 1),
            partial(_write_vocabulary_shard, tables[0]),
        ).count()

        ngram_counts_df = texts_df.mapInArrow(
            partial(_partition_ngram_counts, tables[0], order), BLOCK_SCHEMA
        )
        for n in range(order, 0, -1):
            shape = (n, 1 if n == order else 5)
            ngram_counts_df = sum_shards(
                ngram_counts_df,
                num_shards,
                shape,
                partial(_write_ngram_shard, tables[n]),
            )
        ngram_counts_df.count()

    _summarize_tables(spark, tables).write.parquet(f"{model_dir}/summary")
    return KneserNeyModel(spark, model_dir)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes(), words.bounds[1:], _EOS_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def _pad_with_bos(ids: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Prepend beginning-of-sequence tokens so each text's first tokens have a full context."""
    return np.insert(ids, np.repeat(bounds[:-1], order - 1), _BEGIN)


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], tokenize: Callable[[pa.Array], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield batches of about `_TOKENS_PER_BATCH` tokens, never splitting a text across batches."""
    buffer = []
    for chunk in split_batches(batches):
        buffer.append(tokenize(chunk["text"]))
        if sum(map(len, buffer)) >= _TOKENS_PER_BATCH:
            tokens, buffer = np.concatenate(buffer), []
            yield tokens
    if buffer:
        yield np.concatenate(buffer)


def _partition_word_counts(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes in _iter_token_batches(batches, lambda texts: _hash_tokens(texts)[0]):
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        yield partition_counts(Tally([unique_hashes], [counts]), shards)


def _write_vocabulary_shard(table: _TableRef, shard: int, tally: Tally) -> list[Tally]:
    """Write a vocabulary shard, assigning small ids to frequent words so n-grams compress well."""
    (counts,) = tally.counts
    ids = np.empty(len(counts), np.int64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        np.arange(len(counts)) * table.shards + shard
    )
    write_shard(
        shard_path(table.folder, shard), tally.keys(), [_FIRST_ID + ids, counts], 64
    )
    return []


def _partition_ngram_counts(
    vocabulary: _TableRef, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_texts(texts: pa.Array) -> np.ndarray:
        hashes, bounds = _hash_tokens(texts)
        ids, _ = vocabulary.look_up(Tally([hashes], []).keys())
        return _pad_with_bos(downcast_integers(ids), bounds, order)

    for padded_ids in _iter_token_batches(batches, encode_texts):
        ends = np.flatnonzero(padded_ids != _BEGIN)
        ngrams = [padded_ids[ends - lag] for lag in reversed(range(order))]
        yield partition_counts(
            Tally(ngrams, [np.ones(len(ends), np.uint8)]), vocabulary.shards
        )


def _write_ngram_shard(table: _TableRef, shard: int, tally: Tally) -> list[Tally]:
    """Write an n-gram shard and return its suffix and context counts for the next lower order."""
    write_shard(shard_path(table.folder, shard), tally.keys(), tally.counts, 32)
    if len(tally.grams) == 1:
        return []
    ngrams, (counts, *_) = tally.take(np.flatnonzero(tally.counts[0]))
    zeros = np.zeros(len(counts), bool)
    return [
        Tally(ngrams[1:], [~zeros, zeros, zeros, zeros, zeros]),
        Tally(ngrams[:-1], [zeros, counts, counts == 1, counts == 2, counts >= 3]),
    ]


def _summarize_tables(spark: SparkSession, tables: list[_TableRef]) -> DataFrame:
    """Return one row of `CountStats` per table, with its `order`, `name` and number of `shards`."""

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order, table in enumerate(tables):
                counts = Shard(open_file(shard_path(table.folder, shard))).column(
                    0 if order else 1
                )
                count_of_counts = np.bincount(
                    np.minimum(counts, 5).astype(np.uint8), minlength=6
                ).tolist()
                stats = CountStats(
                    sum(count_of_counts[1:]), int(counts.sum()), *count_of_counts[1:5]
                )
                metadata = {"order": order, "name": table.folder.rpartition("/")[2]}
                yield pa.RecordBatch.from_pylist([metadata | stats._asdict()])

    schema = "order long, name string, " + ", ".join(
        f"{name} long" for name in CountStats._fields
    )
    by_table = (
        spark.range(tables[0].shards)
        .mapInArrow(compute_shard_stats, schema)
        .groupBy("order", "name")
    )
    sum_aggs = [F.sum(name).alias(name) for name in CountStats._fields]
    return by_table.agg(F.count("*").alias("shards"), *sum_aggs)
