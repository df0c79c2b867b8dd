import random
from itertools import combinations

import pytest

from kickstand.llm import prefix_join, queries
from kickstand.llm.prefix_join import PrefixJoin
from kickstand.operators.lookup import BROADCAST_LIMIT_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    stored_rows,
    reference_words,
)
from tests.settings import overridden


def shingles(text, width):
    words = reference_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts, width, threshold_percent):
    """Compare all pairs and return the links between equivalence classes and the `components` rows."""
    shingle_sets = {
        doc_id: frozenset(shingles(text, width))
        for doc_id, text in sorted(texts.items())
    }
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    links, roots = {}, {
        doc_id: representatives.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    classes = dict(roots)
    for left, right in combinations(sorted(representatives.values()), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 100 * intersection_size >= threshold_percent * union_size:
            links[left, right] = intersection_size / union_size
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return links, [
        (doc_id, len(shingle_set), roots[doc_id], classes[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ]


def make_near_duplicate_texts():
    """Generate copies with varying edit counts, a chain of successive edits, and texts sharing a passage."""
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [f"new{rng.randrange(40)}"]
        return " ".join(words)

    texts = [
        apply_random_edits(generate_text(n % 3, 120), rng.randrange(6))
        for n in range(150)
    ]
    texts += [f"{generate_text(4, 100)} own{n}" for n in range(40)]
    texts += [
        f"{generate_text(5, 60)} {generate_text(100 + n, n % 12)}" for n in range(40)
    ]
    texts += [generate_text(n, 8, "a b")[: 5 + n] for n in range(30)]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                texts[-1] if len(texts[-1]) > 200 else generate_text(6, 150), 1
            )
        )
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, limit", [(3, 90, 10**9), (5, 80, 0), (1, 50, 10**9)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, limit
):
    monkeypatch.setattr(prefix_join, "_BLOCK_SETS", 4)
    texts = make_near_duplicate_texts()
    links, components = brute_force_components(dict(enumerate(texts)), width, percent)
    with overridden(spark, {BROADCAST_LIMIT_CONF: str(limit)}):
        join = PrefixJoin(
            make_numbered_documents(spark, texts), width, percent, batch_bytes=20_000
        )
        assert sorted(join.components().collect()) == components
        assert sorted(join.links().collect()) == [
            (*pair, links[pair]) for pair in sorted(links)
        ]
        assert sorted(join.classes().collect()) == [
            (doc_id, size, class_id) for doc_id, size, _, class_id in components
        ]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    words = [f"w{n}" for n in range(11)]
    rows = [
        (3, words[:9]),
        (2, words[:10]),
        (1, words[2:]),
        (2, words[:10]),
        (None, words[:10]),
    ]
    join = PrefixJoin(
        documents(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]),
        1,
        90,
    )
    actual = sorted((row[:3] for row in join.components().collect()), key=str)
    assert actual == [(1, 9, 1), (2, 10, 2), (2, 10, 2), (3, 9, 2), (None, 10, None)]


def test_handles_empty_input(spark):
    assert PrefixJoin(make_numbered_documents(spark, [])).components().collect() == []


def test_query_matches_brute_force(spark, small_data):
    _, expected = brute_force_components(
        {row["doc_id"]: row["text"] for row in stored_rows(small_data)}, 3, 90
    )
    assert (
        sorted(queries.near_duplicate_components(spark, small_data).collect())
        == expected
    )
