import re

import pyarrow as pa
import pyarrow.parquet as pq

from kickstand.llm import queries
from kickstand.llm.digest_index import DigestIndex, deduplicate, digest_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    get_executed_plan,
    generate_text,
    run_sql,
)
from tests.plain import assert_tables_equal


def outcomes(decisions):
    return {row.doc_id: row[1:4] for row in decisions.collect()}


def test_deduplicates_across_incremental_loads(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    first_load = documents(
        spark, [(5, "a b"), (6, "a  b"), (7, "a\t\nb"), (8, "A b"), (9, None)]
    )
    assert outcomes(
        deduplicate(first_load, DigestIndex(spark, str(tmp_path), buckets=3))
    ) == {
        5: (6, 3, False),
        6: (6, 3, True),
        7: (6, 3, False),
        8: (8, 1, True),
        9: (9, 1, True),
    }
    reopened_index = DigestIndex(spark, str(tmp_path), buckets=5)
    second_load = documents(spark, [(1, "a      b"), (2, " "), (3, "a b")])
    for _ in range(2):
        actual = outcomes(deduplicate(second_load, reopened_index))
        assert actual == {1: (6, 1, False), 2: (9, 1, False), 3: (3, 1, True)}
    assert (reopened_index.buckets, reopened_index.read().count()) == (3, 4)
    assert spark.catalog.listTables() == tables_before


def test_index_is_sorted_and_joined_without_index_side_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests = digest_documents(
        make_numbered_documents(spark, [generate_text(n, 5) for n in range(60)])
    )
    index.add(digests)
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    assert len(buckets) == 3 and all(bucket == sorted(bucket) for bucket in buckets)
    plan = get_executed_plan(index.unseen(digests))
    assert re.search("SortMergeJoin .*LeftAnti", plan) and not re.search(
        "Python|Arrow", plan
    )
    assert "Aggregate" not in plan
    index_side = plan.rpartition("+- Sort [digest")[2]
    assert "Bucketed: true" in index_side and "Exchange" not in index_side


def test_handles_null_and_duplicate_ids_and_empty_input(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    assert deduplicate(make_numbered_documents(spark, []), index).collect() == []
    df = documents(spark, [(1, "a"), (1, "a"), (None, "a "), (None, "b")])
    actual = {row[:4] for row in deduplicate(df, index).collect()}
    assert actual == {(1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)}


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["hot"] * 50, f"h{' ' * 9000}ot"]
    texts += ["y" * 10**6, "y" * 10**6 + "z"]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    for data_dir in (small_data, str(tmp_path)):
        expected = run_sql(queries.DUPLICATE_GROUPS_SQL, data_dir)
        assert_tables_equal(queries.duplicate_groups(spark, data_dir), expected)
