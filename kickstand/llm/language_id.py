"""Word-level language identification, which detects language switches within a text.

The model is a linear-chain conditional random field. Labels are only available per document, so it
is trained on synthetic sequences that splice together runs of words from documents with different
labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm import crf
from kickstand.llm.arrays import (
    lengths_to_bounds,
    distinct,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
    to_lists,
)
from kickstand.llm.tasks import (
    CHUNK_BYTES,
    split_batches,
    ship_package,
    select_clean_text,
)
from kickstand.llm.word_features import (
    FEATURE_BITS,
    Features,
    Lexicon,
    build_lexicon,
    split_alphabetic_words,
)
from kickstand.llm.words import Words

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# The model is broadcast to every executor and takes about 1 MB per language.
_MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"

_EPOCHS = 2
_MIN_TRAINING_STEPS = 40
_RUNS_PER_STEP = 256
_MEAN_RUN_WORDS = 24
_MEAN_RUNS_PER_SEQUENCE = 2
_FEATURE_RATE, _TRANSITION_RATE = 0.1, 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The columns of `weights` and `transitions` are in `languages` order."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct column of `lang_pred`, `score` and `spans` for the full text.

        `lang_pred` is the language with the highest expected fraction of words, with ties broken
        alphabetically, and `score` is that fraction. `spans` lists runs of same-language words as
        (start, end, lang), using code point offsets. Text that is null or contains no letters is
        labelled "und" with score 0 and no spans.
        """
        spark = SparkSession.active()
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)
        chunk_bytes = CHUNK_BYTES * 2 // max(len(self.languages), 4)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def language(texts: pa.Array) -> pa.Array:
            chunks = split_batches([pa.record_batch({"text": texts})], size=chunk_bytes)
            return pa.concat_arrays(
                [broadcast_model.value._predict(chunk["text"]) for chunk in chunks]
            )

        return language(F.when(text.rlike(LETTER_PATTERN), F.make_valid_utf8(text)))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_alphabetic_words(texts)
        hashes = words.hashes()
        unique_indices, inverse_indices = distinct(hashes)
        scores = Features(
            words, unique_indices, self.lexicon.look_up(hashes[unique_indices])
        ).scores(self.weights)
        marginals = crf.compute_marginals(
            scores.take(inverse_indices, axis=0), words.bounds, self.transitions
        )
        word_counts = np.diff(words.bounds)
        lang_fractions = (
            row_sums(marginals.astype(float), words.bounds)
            / np.maximum(word_counts, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predictions = lang_names.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=1), len(self.languages)
            )
        )
        spans = _build_language_spans(words, marginals.argmax(axis=1), lang_names)
        columns = [predictions, lang_fractions.max(axis=1).round(6), spans]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def train_language_model(
    documents_df: DataFrame,
    sample_rows: int = 4000,
    excerpt_chars: int = 500,
    lexicon_size: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    The lexicon is built from all valid rows. The weights are fitted on a sample of at most
    `sample_rows` rows, roughly balanced across languages, using `excerpt_chars` characters from a
    random offset in each. The model is independent of row order and partitioning. If there are no
    valid rows, its only language is "und".
    """
    valid_df = documents_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    lang_counts = dict(
        valid_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {_MAX_LANGUAGES} languages apart.")
    lang_counts = lang_counts or {UNDETERMINED: 0}
    labelled_df = valid_df.withColumn(
        "label", F.array_position(F.lit([*lang_counts]), F.col("lang")) - 1
    )

    text_hash = F.xxhash64("text", F.lit(seed))
    priority = (
        F.pmod(text_hash, 2**40)
        / 2**40
        * F.lit([*lang_counts.values()])[F.col("label")]
    )
    start = (
        F.pmod(
            F.xxhash64(text_hash),
            F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    excerpt = F.substr(F.col("text"), start.cast("int"), F.lit(excerpt_chars))
    sample = labelled_df.select(
        priority.alias("priority"), "label", excerpt.alias("text")
    )
    # Each language has about one row per unit of priority, so only a few thousand reach one task.
    sample = sample.filter(F.col("priority") < 2 * sample_rows).distinct()
    sample = sample.orderBy(*sample.columns).limit(sample_rows).toArrow()

    model = LanguageModel(
        [*lang_counts],
        build_lexicon(labelled_df, lexicon_size),
        np.zeros((2**FEATURE_BITS, len(lang_counts)), np.float32),
        np.zeros((len(lang_counts), len(lang_counts)), np.float32),
    )
    _fit(
        model,
        split_alphabetic_words(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        seed,
    )
    return model


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `doc_id` and language prediction for each row, without a shuffle.

    See `LanguageModel.predict`. Null and duplicate ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    prediction = model.predict(F.col("text")).alias("found")
    return (
        select_clean_text(documents_df)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def _fit(model: LanguageModel, words: Words, labels: np.ndarray, seed: int) -> None:
    """Maximize the likelihood of spliced sequences with AdaGrad, updating the model in place."""
    if not len(words.starts):
        return
    lexicon_entries = model.lexicon.look_up(words.hashes())
    labels = labels[bounds_to_row_indices(words.bounds)]
    weights = model.weights
    transitions = model.transitions
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for word_indices, bounds in _generate_spliced_sequences(
        words, np.random.default_rng(seed)
    ):
        features = Features(words, word_indices, lexicon_entries[word_indices])
        score_grads, transition_grads = crf.compute_gradients(
            features.scores(weights), bounds, transitions, labels[word_indices]
        )
        rows, weight_grads = features.gradient(score_grads)
        weight_accumulator[rows] += weight_grads**2
        weights[rows] += (
            _FEATURE_RATE * weight_grads / np.sqrt(weight_accumulator[rows])
        )
        transition_accumulator += transition_grads**2
        transitions += (
            _TRANSITION_RATE * transition_grads / np.sqrt(transition_accumulator)
        )


def _generate_spliced_sequences(
    words: Words, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and sequence bounds for each training step."""
    nonempty_text_indices = np.flatnonzero(np.diff(words.bounds))
    num_steps = _EPOCHS * len(words.starts) // (_RUNS_PER_STEP * _MEAN_RUN_WORDS)
    for _ in range(_MIN_TRAINING_STEPS + num_steps):
        text_indices = rng.choice(nonempty_text_indices, _RUNS_PER_STEP)
        low = words.bounds[text_indices]
        high = words.bounds[text_indices + 1]
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP), high - low
        )
        starts = rng.integers(low, high - lengths, endpoint=True)
        is_boundary = rng.random(_RUNS_PER_STEP + 1) < 1 / _MEAN_RUNS_PER_SEQUENCE
        is_boundary[[0, -1]] = True
        yield concat_ranges(starts, lengths), lengths_to_bounds(lengths)[is_boundary]


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    run_bounds = np.union1d(find_run_bounds(labels), words.bounds)
    text_bounds = np.searchsorted(run_bounds, words.bounds)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(words.text_starts)[bounds_to_row_indices(text_bounds)]
    starts = to_char_offsets(words.starts[run_bounds[:-1]])
    ends = to_char_offsets(words.ends[run_bounds[1:] - 1])
    columns = [
        starts - text_starts,
        ends - text_starts,
        lang_names.take(labels[run_bounds[:-1]]),
    ]
    return to_lists(
        pa.StructArray.from_arrays(columns, ["start", "end", "lang"]), text_bounds
    )
