import io
import zlib

import numpy as np
import pytest
import zstandard

from kickstand.llm import queries
from kickstand.llm.seekable import DamagedFile, FrameReader, FrameWriter
from kickstand.llm.token_shards import fetch_documents, read_shards, write_shards
from kickstand.llm.tokenizer import word_bpe_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    stored_rows,
    token_ids,
)
from tests.plain import frame
from tests.settings import overridden

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_doc_ids_df(spark, *doc_ids):
    return frame(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_round_trip_across_multiple_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 20) for n in range(30))]
    rows = [(2**62 - 2**57 * n, text) for n, text in enumerate(texts)]
    rows += [(None, "nameless"), *[(5, "twice")] * 2]
    with overridden(spark, NO_COALESCE_CONF):
        write_shards(documents(spark, rows), str(tmp_path), word_bpe_path(), end_id=1)
    actual = sorted(
        read_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [(doc_id, [*token_ids(text), 1]) for doc_id, text in rows]
    assert [(row.doc_id, decode_token_ids(row)) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    shards = sorted(tmp_path.glob("*.zst"))
    compressed = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shards) > 3
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for row in actual for token_id in decode_token_ids(row)
    ]

    fetched = fetch_documents(
        make_doc_ids_df(spark, 5, 2**62, 2**62, 6, None), str(tmp_path)
    ).collect()
    assert sorted(fetched) == [row for row in actual if row.doc_id in (5, 2**62)]


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    texts = [generate_text(n, 20) for n in range(3)]
    write_shards(
        make_numbered_documents(spark, texts), str(tmp_path), word_bpe_path(), end_id=1
    )
    # Intentionally corrupt the first document's frame.
    shard = min(tmp_path.glob("*.zst"))
    content = bytearray(shard.read_bytes())
    content[20] ^= 1
    shard.write_bytes(content)
    (row,) = fetch_documents(make_doc_ids_df(spark, 1), str(tmp_path)).collect()
    assert decode_token_ids(row) == [*token_ids(texts[1]), 1]
    with pytest.raises(Exception, match="DamagedFile"):
        fetch_documents(make_doc_ids_df(spark, 0), str(tmp_path)).collect()


def test_reader_detects_checksum_mismatch_and_truncated_footer():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, level=3)
    writer.add(b"first")
    writer.add(b"second")
    writer.finish(b"note")
    # Both copies are intentionally corrupt: one has a modified frame, the other a truncated footer.
    reader = FrameReader(io.BytesIO(buffer.getvalue().replace(b"first", b"worst")))
    assert (reader.frame(1), reader.note()) == (b"second", b"note")
    with pytest.raises(DamagedFile, match="checksum"):
        reader.frame(0)
    with pytest.raises(DamagedFile, match="seek table"):
        FrameReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_handles_empty_input(spark, tmp_path):
    write_shards(
        make_numbered_documents(spark, []), str(tmp_path), word_bpe_path(), end_id=1
    )
    assert read_shards(spark, str(tmp_path)).collect() == []
    assert fetch_documents(make_doc_ids_df(spark, 1), str(tmp_path)).collect() == []


def test_query_checksums_match_reference_tokenizer(spark, tiny_data):
    rows = collect_by_id(queries.stored_token_ids(spark, tiny_data))
    offset = 0
    for source in sorted(stored_rows(tiny_data), key=lambda row: row["doc_id"]):
        expected_ids = np.array([*token_ids(source["text"]), 1], "<u4")
        assert rows.pop(source["doc_id"])[1:] == (
            offset,
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
        offset += len(expected_ids)
    assert not rows
