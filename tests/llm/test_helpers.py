import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstand.llm import tokenizer
from kickstand.llm.arrays import distinct
from kickstand.llm.components import connected_components
from kickstand.llm.hash_arrays import MappedTable, shard_path, write_shard
from kickstand.llm.storage import (
    create_output_dir,
    cache_locally,
    mounted_path,
    new_file,
)
from kickstand.llm.tasks import split_batches, select_clean_text
from kickstand.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, token_ids
from tests.plain import frame

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("ab \n\t\0é") | st.characters(codec="utf-8"))
)


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer.word_bpe_path(), encoding="utf-8") as file:
        return tokenizer.Encoder(file.read())


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    decoded_words = words.spelled(np.arange(len(words.starts)))
    assert decoded_words == sum(expected, [])
    assert np.diff(words.bounds).tolist() == [len(row) for row in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(decoded_words, hashes)))
        == len(set(decoded_words))
        == len(set(hashes))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    texts = [text or "" for text in texts]
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])] == [
        [*token_ids(text), 7] for text in texts
    ]


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
@settings(deadline=None, database=None)
def test_distinct_sorts_values_differing_only_in_low_bits(values):
    values = np.array(values, np.uint64)
    unique_indices, ranks = distinct(values)
    assert values[unique_indices].tolist() == sorted(set(values.tolist()))
    assert values[unique_indices][ranks].tolist() == values.tolist()


def test_small_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizer, "_REMEMBERED_IDS", 500)
    with open(tokenizer.word_bpe_path(), encoding="utf-8") as file:
        small_cache_encoder = tokenizer.Encoder(file.read())
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(seed, 100) for seed in range(9)),
    ]:
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == token_ids(
            text
        )


def test_split_batches_preserves_rows_and_limits_size():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 4, 4, 4, 50, 1, 0, 9)]}
    )
    chunks = list(split_batches([batch, batch.slice(0, 0)], size=10))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert all(sum(map(len, chunk["text"].to_pylist()[:-1])) < 10 for chunk in chunks)


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("key_bits", [32, 64])
def test_mapped_table_lookup_finds_only_stored_keys(tmp_path, size, key_bits):
    random_keys = np.random.default_rng(0).integers(
        2**64, size=2 * size + 1, dtype=np.uint64
    )
    keys = np.sort(random_keys[:size])
    missing_keys = random_keys[size:]
    for shard in range(3):
        shard_keys = keys[keys % 3 == shard]
        write_shard(
            shard_path(str(tmp_path), shard),
            shard_keys,
            [shard_keys % 7 + 1, shard_keys >> 20],
            key_bits,
        )
    table = MappedTable(str(tmp_path), 3)
    lookup_keys = np.concatenate([random_keys[:size], random_keys[:size]])
    assert table.look_up(lookup_keys).tolist() == [
        (lookup_keys % 7 + 1).tolist(),
        (lookup_keys >> 20).tolist(),
    ]
    assert not table.look_up(missing_keys).any()


def test_new_file_writes_atomically(tmp_path):
    with pytest.raises(KeyError), new_file(f"file:{tmp_path}/a b") as stream:
        stream.write(b"half")
        raise KeyError
    assert not (tmp_path / "a b").exists()
    for _ in range(2):
        with new_file(f"file://{tmp_path}/a b") as stream:
            stream.write(b"whole")
    assert [name for name in os.listdir(tmp_path) if name[0] != "."] == ["a b"]
    assert (tmp_path / "a b").read_bytes() == b"whole"
    assert mounted_path("hdfs://cluster/a") is None


def test_cache_locally_copies_directory_only_once(tmp_path):
    for name in ("table", "cache"):
        (tmp_path / name).mkdir()
    for content in (b"first", b"second"):
        (tmp_path / "table" / "shard").write_bytes(content)
        cached_dir = cache_locally(f"file:{tmp_path}/table", f"{tmp_path}/cache")
        assert Path(cached_dir, "shard").read_bytes() == b"first"


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    df = frame(spark, [(1, b"a\xffb")], "doc_id int, text binary")
    clean_df = select_clean_text(df.withColumn("text", df.text.cast("string")))
    assert clean_df.toArrow()["text"].to_pylist() == ["a\ufffdb"]


def test_create_output_dir_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        create_output_dir(spark, str(tmp_path))


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, n) for n in range(100, 200)),
        (7, 7),
        (300, None),
    ]
    roots = connected_components(
        frame(spark, edges, "one bigint, other bigint")
    ).collect()
    expected = [(n, -20) for n in range(-19, 20)] + [(n, 100) for n in range(101, 200)]
    assert sorted(roots) == expected
