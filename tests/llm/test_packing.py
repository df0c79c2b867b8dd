import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from kickstand.llm import queries
from kickstand.llm.hilbert import hilbert_keys
from kickstand.llm.packing import assemble_sequences, pack_documents
from kickstand.llm.tokenizer import word_bpe_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    stored_rows,
    token_ids,
)
from tests.settings import overridden

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces sorted by position, asserting that they fill all sequences but the last."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_once_in_hilbert_order(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed % 10, 30) for seed in range(40))]
    with overridden(spark, NO_COALESCE_SETTINGS):
        packed_df = pack_documents(
            make_numbered_documents(spark, texts),
            word_bpe_path(),
            2,
            sequence_length=64,
        )
        pieces = sort_and_validate_pieces(packed_df.collect(), 64)
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in pieces]
    assert sort_keys == sorted(sort_keys)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 2] for doc_id, text in enumerate(texts)
    }

    sequences = sorted(
        assemble_sequences(packed_df, pad_id=9, sequence_length=64).collect()
    )
    padding = (9).to_bytes(4, "little") * (64 - sequences[-1].n_tokens)
    assert (
        b"".join(seq.ids for seq in sequences)
        == b"".join(p.ids for p in pieces) + padding
    )
    assert [doc_id for seq in sequences for doc_id in seq.doc_ids] == [
        piece.doc_id for piece in pieces
    ]


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        "ba de ki lo",
        "xa ye zi wo",
        "tron mix flux",
        "schü ver tz",
        "ción que ado",
    ]
    texts = [generate_text(n, 400, topics[n % 5]) for n in range(100)]
    pieces = pack_documents(
        make_numbered_documents(spark, texts), word_bpe_path(), 2
    ).collect()
    topic_ids = [
        piece.doc_id % 5
        for piece in sort_and_validate_pieces(pieces, 4096)
        if piece.start == 0
    ]
    assert np.mean(np.diff(topic_ids) == 0) > 0.6


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    df = documents(spark, [(None, "a"), (1, "b"), (1, "b")])
    pieces = sort_and_validate_pieces(
        pack_documents(df, word_bpe_path(), 2).collect(), 4096
    )
    assert Counter(piece.doc_id for piece in pieces) == {None: 1, 1: 2}
    assert (
        pack_documents(make_numbered_documents(spark, []), word_bpe_path(), 2).collect()
        == []
    )


def test_query_checksums_match_reference_tokenizer(spark, tiny_data):
    tokens_by_doc = {
        row["doc_id"]: [*token_ids(row["text"]), 2] for row in stored_rows(tiny_data)
    }
    pieces = sort_and_validate_pieces(
        queries.packed_pieces(spark, tiny_data).collect(), 4096
    )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        doc_token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(doc_token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
