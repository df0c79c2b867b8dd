import pytest
from pyspark.sql import functions as F

from kickstand.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    extract_lz_phrases,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.plain import frame


def exact_jaccard(left_text, right_text):
    a = extract_lz_phrases((left_text or "").encode())
    b = extract_lz_phrases((right_text or "").encode())
    return len(a & b) / len(a | b) if a | b else 1.0


def estimate_similarities(spark, pairs, signature_size):
    df = frame(spark, pairs, "one string, other string")
    signatures = (fingerprint(F.col(name), signature_size) for name in df.columns)
    return [
        value
        for (value,) in df.select(
            estimate_jaccard(*signatures, signature_size)
        ).collect()
    ]


def test_lz_phrases_are_shortest_unseen_substrings():
    assert extract_lz_phrases(b"aababcabcda") == {"a", "ab", "abc", "abcd"}


def test_jaccard_estimate_is_exact_when_all_phrases_fit_in_signature(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    assert estimate_similarities(spark, pairs, 2000) == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs]
    )


def test_jaccard_estimate_tracks_overlap_throughout_long_texts(spark):
    text = generate_text(1, 40_000)
    other_text = generate_text(2, 40_000, "xa ye zi wo vu qa")
    pairs = [
        (text, text[: len(text) * n // 4] + other_text[len(text) * n // 4 :])
        for n in range(4)
    ]
    estimates = estimate_similarities(spark, pairs, 512)
    assert estimates == sorted(estimates) and estimates[-1] < 0.9
    assert estimates == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs], abs=0.07
    )


def test_fingerprints_every_row_using_only_its_text(spark):
    rows = collect_by_id(
        fingerprint_documents(
            make_numbered_documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        signature = rows[doc_id].fingerprint
        assert (
            signature
            == sorted(set(signature))
            == rows[len(rows) - 1 - doc_id].fingerprint
        )
        assert len(signature) == min(
            len(extract_lz_phrases((text or "").encode())), 128
        )
    assert (
        fingerprint_documents(
            documents(spark, [(None, "a"), (1, "b"), (1, "b")])
        ).count()
        == 3
    )
    assert fingerprint_documents(make_numbered_documents(spark, [])).collect() == []
