import itertools
import zlib

import numpy as np
import pytest

from kickstand.llm import crf, queries
from kickstand.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    stored_rows,
)

# Three synthetic languages. They share some syllables, so single words can be ambiguous.
SYLLABLES = {"aa": "ba de ki lo na", "bb": "schü tz ö ver na", "cc": "жи во ра ki na"}


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    examples += [(None, "zz"), ("123", "zz"), ("no label", None), examples[0]]
    return documents(
        spark, [(n, *row) for n, row in enumerate(examples)], ", lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def log_likelihoods(scores, transitions):
    paths = list(itertools.product(range(len(transitions)), repeat=len(scores)))
    path_scores = [
        scores[range(len(p)), p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
    ]
    return dict(zip(paths, path_scores - np.logaddexp.reduce(path_scores)))


@pytest.mark.parametrize("lane", [2, 64])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(12, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    bounds = np.array([0, 0, 7, 8, 12, 12])
    expected = np.zeros((12, 3))
    for start, end in [(0, 7), (7, 8), (8, 12)]:
        for path, log_prob in log_likelihoods(scores[start:end], transitions).items():
            expected[range(start, end), path] += np.exp(log_prob)
    assert crf.compute_marginals(scores, bounds, transitions) == pytest.approx(
        expected, abs=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = (0, 2, 2, 1)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    gradients = crf.compute_gradients(
        scores, np.array([0, 4]), transitions, np.array(labels)
    )
    baseline = log_likelihoods(scores, transitions)[labels]
    for values, gradient in zip((scores, transitions), gradients):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                log_likelihoods(scores, transitions)[labels] - baseline
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_detects_language_span_boundaries(spark, model):
    lengths = {"cc": 30, "bb": 12, "aa": 58}
    segments = [
        (lang, generate_text(77, n, SYLLABLES[lang])) for lang, n in lengths.items()
    ]
    text = " ".join(segment for _, segment in segments).upper()
    (row,) = identify_languages(make_numbered_documents(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.58, abs=0.03))
    assert [span.lang for span in row.spans] == ["cc", "bb", "aa"]
    assert (row.spans[0].start, row.spans[-1].end) == (0, len(text))
    for span, (_, segment) in zip(row.spans, segments):
        assert span.start == pytest.approx(text.index(segment.upper()), abs=12)


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    (row,) = identify_languages(make_numbered_documents(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = collect_by_id(
        identify_languages(
            make_numbered_documents(spark, [*EDGE_CASE_TEXTS, "🚲 ½ …"]), model
        )
    )
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, ""]):
        if any(map(str.isalpha, text or "")):
            assert rows[doc_id].lang_pred in SYLLABLES and 0 < rows[doc_id].score <= 1
        else:
            assert rows[doc_id][1:] == ("und", 0, [])
    duplicates_df = documents(
        spark, [(None, "bade lo"), (1, "bade lo"), (1, "bade lo")]
    )
    assert [
        row.lang_pred for row in identify_languages(duplicates_df, model).collect()
    ] == ["aa"] * 3
    assert identify_languages(make_numbered_documents(spark, []), model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, [], ", lang string"))
    rows = identify_languages(
        make_numbered_documents(spark, ["some words", None]), empty_model
    ).collect()
    assert [row.lang_pred for row in rows] == ["und", "und"]


def test_partitioning_does_not_change_the_model(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(5)).weights, model.weights
    )


def test_held_out_accuracy(spark, small_data):
    rows = collect_by_id(queries.document_languages(spark, small_data))
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(small_data)}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert rows.keys() == labels.keys()
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out_ids
    assert (
        np.mean([rows[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids])
        > 0.98
    )
