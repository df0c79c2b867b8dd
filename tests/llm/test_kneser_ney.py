import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kickstand.llm import kneser_ney, queries
from kickstand.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    run_sql,
    reference_words,
)
from tests.plain import assert_tables_equal

BEGIN, END = " begin", " end"


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = {ngram[-1] for ngram in counts}
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, *(self.discount(count_freqs, k) for k in (1, 2, 3))]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_freqs, k):
        if not (count_freqs[1] and count_freqs[k]):
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def grams(self, text):
        tokens = [*[BEGIN] * (self.order - 1), *reference_words(text), END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        if not followers:
            return lower_order_prob
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def score(self, text):
        ngram_counts = Counter(self.grams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 28, 80, "ba de Ki lo") for seed in range(30)),
]
UNSEEN_TEXTS = [generate_text(99, 200, "ba de ki zu"), "never seen before", "ONE"]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_kneser_ney(
        make_numbered_documents(spark, TRAINING_TEXTS),
        str(tmp_path),
        order,
        shard_text_bytes=9000,
    )
    scores = collect_by_id(
        KneserNeyModel(spark, str(tmp_path)).score(
            make_numbered_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS)
        )
    )
    reference = ReferenceModel(TRAINING_TEXTS, order)
    for doc_id, text in enumerate(TRAINING_TEXTS + UNSEEN_TEXTS):
        row, tokens = scores[doc_id], [*reference_words(text), END]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in reference.words for t in tokens),
        )
        assert row.score == pytest.approx(reference.score(text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))


@pytest.mark.parametrize(
    "context", [(BEGIN, BEGIN), ("ba", "de"), ("never", "ba"), ("no", "idea")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    probabilities = [
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_input_and_null_or_duplicate_ids(spark, tmp_path):
    model = train_kneser_ney(make_numbered_documents(spark, []), str(tmp_path))
    assert (model.vocabulary_size, model.train_tokens) == (0, 0)
    assert model.score(make_numbered_documents(spark, [])).count() == 0
    rows = model.score(documents(spark, [(None, "a"), (1, "b"), (1, "b")])).collect()
    assert Counter(row[:5] for row in rows) == {
        (None, 2, 0, 0, 0): 1,
        (1, 2, 0, 0, 0): 2,
    }


def test_model_on_unmounted_storage_loads_from_local_copy(spark, tmp_path, monkeypatch):
    model = train_kneser_ney(
        make_numbered_documents(spark, UNSEEN_TEXTS), str(tmp_path), order=2
    )
    monkeypatch.setattr(kneser_ney, "mounted_path", lambda _: None)
    scored = model._score(pa.record_batch({"doc_id": [0], "text": ["never one"]}))
    assert scored["score"].to_pylist() == pytest.approx(
        [ReferenceModel(UNSEEN_TEXTS, 2).score("never one")]
    )


def test_query_matches_sql_and_gains_more_on_training_than_held_out_texts(
    spark, small_data
):
    scores_df = queries.language_model_scores(spark, small_data)
    assert_tables_equal(
        scores_df.drop("score", "perplexity"),
        run_sql(queries.UNIGRAM_SCORES_SQL, small_data),
    )
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    gains = dict(scores_df.groupBy("held_out").agg(gain_per_token).collect())
    assert gains[False] > gains[True] > 0
