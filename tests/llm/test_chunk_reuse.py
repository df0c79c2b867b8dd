import hashlib
import os
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand.llm import queries
from kickstand.llm.chunk_reuse import decode_ids, encode_documents
from kickstand.llm.chunking import Chunk, find_chunk_spans, stitch_encodings
from kickstand.llm.tokenizer import Encoder, SharedTokenizer
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    token_ids,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "'s",
    "'",
    "the",
    "E",
    "́",
    "12",
    "!?",
    "é",
    "語",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "unbelievably" * 5,
    "some ordinary words that fill a chunk up",
]


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_of(name):
    return Encoder(Path(get_vocabulary_path(name)).read_text(encoding="utf-8"))


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    texts = ["", passage, f"ü{generate_text(2, 37)}{passage}!", "", "x" * 999]
    chunks = [[] for _ in texts]
    for text_index, start, end in find_chunk_spans(texts, 200):
        chunks[text_index].append(texts[text_index][start:end])
    assert ["".join(text_chunks) for text_chunks in chunks] == texts
    assert len(chunks[1]) > 30 and len(set(chunks[1]) - set(chunks[2])) <= 3


@pytest.mark.parametrize("name", VOCABULARIES)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=60),
    st.lists(st.floats(0, 1), max_size=4),
)
@settings(deadline=None, database=None)
def test_stitching_matches_tokenizer_for_arbitrary_boundaries(
    name, fragments, split_fractions
):
    text = "".join(fragments)
    path = get_vocabulary_path(name)
    boundaries = sorted(
        {0, len(text), *(int(fraction * len(text)) for fraction in split_fractions)}
    )
    chunks = [
        Chunk(start, end, np.array(token_ids(text[start:end], path), "<u2").tobytes())
        for start, end in pairwise(boundaries)
    ]
    for result in stitch_encodings(
        encoder_of(name), [text, text], [chunks, chunks[1::2]]
    ):
        assert np.frombuffer(result.ids, "<u2").tolist() == token_ids(text, path)


def test_stitching_expands_margins_until_token_ids_match():
    # The last tokens of a repeated-character run depend on where it starts, however long it is.
    text = f"{'!' * 41} {generate_text(3, 200)}"
    name = VOCABULARIES[0]
    for start in range(1, 9):
        chunk = Chunk(
            start, len(text), np.array(token_ids(text[start:]), "<u2").tobytes()
        )
        (result,) = stitch_encodings(encoder_of(name), [text], [[chunk]])
        assert np.frombuffer(result.ids, "<u2").tolist() == token_ids(text)
        assert result.reused > len(result.ids) / 2


@pytest.mark.parametrize("name", VOCABULARIES)
def test_reuses_shared_passages_and_matches_tokenizer(spark, name):
    passage = generate_text(1, 1500)
    path = get_vocabulary_path(name)
    overlapping_texts = [
        f"{generate_text(n, n)}{passage}{generate_text(-n, 5)}" for n in range(2, 30)
    ]
    texts = [
        *overlapping_texts,
        generate_text(99, 500),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    tokenizer = SharedTokenizer(spark, path)
    encoded_df = encode_documents(
        make_numbered_documents(spark, texts), tokenizer, mean_chunk=400
    )
    rows = collect_by_id(
        encoded_df.withColumn("text", decode_ids(F.col("ids"), tokenizer))
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == token_ids(text, path)
        assert rows[doc_id].text == corpus.tokenizer(path).decode(
            rows[doc_id].ids, False
        )
    assert all(
        rows[n].n_reused > len(rows[n].ids) / 2 for n in range(len(overlapping_texts))
    )
    assert rows[len(overlapping_texts)].n_reused == 0


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    tokenizer = SharedTokenizer(spark, get_vocabulary_path(VOCABULARIES[0]))
    rows = [
        (None, generate_text(1, 500)),
        *[(1, generate_text(1, 500))] * 3,
        (1, generate_text(2, 500)),
    ]
    actual = encode_documents(documents(spark, rows), tokenizer).collect()
    expected = Counter((doc_id, *token_ids(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert (
        encode_documents(make_numbered_documents(spark, []), tokenizer).collect() == []
    )


def test_query_digests_match_tokenizer_and_texts_are_shuffled_once(spark, tiny_data):
    result_df = queries.encoded_documents(spark, tiny_data)
    rows = collect_by_id(result_df)
    for source in corpus.stored_rows(tiny_data):
        ids = token_ids(source["text"])
        texts = (" ".join(map(str, ids)), corpus.tokenizer().decode(ids, False))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert rows[source["doc_id"]][1:4] == (len(ids), *digests)
    assert "ReusedExchange [key" in corpus.get_executed_plan(result_df)
