from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from kickstand.llm.settings import PSEUDONYM_SECRET_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    token_ids,
)
from tests.settings import overridden

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)

# The languages, email address and key are synthetic test data.
SYLLABLES = {"aa": "ba de ki lo", "bb": "schü tz ö ver", "cc": "жи во ра ду"}
EMAIL_ADDRESS = "someone@mail.example.com"


@pytest.fixture(autouse=True)
def key(spark):
    with overridden(spark, {PSEUDONYM_SECRET_CONF: "test key"}):
        yield


def table(spark, rows):
    return documents(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
        EXTRA_COLUMNS_DDL,
    )


def test_pipeline_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    clean_docs = [
        (generate_text(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(8)
    ]
    dirty_docs = {
        100: None,
        101: "12 34 !!",
        102: " ".join(
            generate_text(50, 40, syllables) for syllables in SYLLABLES.values()
        ),
        103: clean_docs[0][0].replace(" ", "\n"),
        104: clean_docs[1][0] + " bade",
        105: f"{generate_text(60, 50, SYLLABLES['aa'])} {EMAIL_ADDRESS} 203.0.113.200",
    }
    rows = [(n, *row) for n, row in enumerate(clean_docs)] + [
        (*row, None) for row in dirty_docs.items()
    ]
    source_df = table(spark, rows)
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in list(STAGES)[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    stage_outputs = [collect_by_id(df) for df in stage_dfs]
    for stage_rows, remaining_dirty_ids in zip(
        stage_outputs, [{103, 104, 105}, {104, 105}, {105}, {105}]
    ):
        assert stage_rows.keys() == {*range(len(clean_docs)), *remaining_dirty_ids}
    final_rows = stage_outputs[-1]
    assert [final_rows[n][1:3] for n in range(len(clean_docs))] == clean_docs
    assert EMAIL_ADDRESS not in final_rows[105].text and final_rows[105].n_chars == len(
        final_rows[105].text
    )
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(row.text), 2] for doc_id, row in final_rows.items()
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(pieces)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 5]),
        ("exact_dedup", [0, 1, 3, None]),
        ("jaccard_join", []),
        ("pii", []),
        ("packing", []),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(spark, name, dropped):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    result_df = STAGES[name](spark, table(spark, [(*row, None) for row in rows]), "")
    retained_ids = [
        row.doc_id for row in result_df.collect() if row.start in (0, "clash")
    ]
    assert sorted(retained_ids + dropped, key=str) == sorted(
        (doc_id for doc_id, _ in rows), key=str
    )


def test_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
