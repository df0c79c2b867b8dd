"""Tests for CSV I/O, table storage and scratch space."""

import itertools
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kickstand.sources import files, scratch
from kickstand.sources.handover import read_csv, replace_named_table, write_csv
from kickstand.sources.table import Snapshot, Table, get_current_version_path
from tests.plain import frame
from tests.settings import overridden

ROW_SCHEMA = "key string, value int, part int"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def replace_by_key(stored, changes):
    return stored.join(changes, "key", "left_anti").unionByName(changes)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    """The test strings combine every character that CSV treats specially."""
    chars = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "\x00", "a", "\ufeff"]
    texts = ["".join(parts) for parts in itertools.product(chars, repeat=3)]
    texts += [
        None,
        "NULL",
        "null",
        "\\N",
        "007",
        "text",
        "é",
        "\U0001f6b2",
        "x" * 100_000,
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    schema = "text string, id int, again string"
    write_csv(frame(spark, rows, schema), str(tmp_path / "csv"))
    actual = read_csv(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == rows


def test_replace_named_table_overwrites_data_and_schema(spark, tmp_path):
    replace_named_table(spark.range(5), "replaced_in_test", str(tmp_path))
    replace_named_table(
        frame(spark, [("a", 1, 1)], ROW_SCHEMA), "replaced_in_test", str(tmp_path)
    )
    assert collect_sorted_rows(spark.table("replaced_in_test")) == [("a", 1, 1)]


def test_replace_named_table_supports_relative_output_dir(spark, tmp_path):
    replace_named_table(
        spark.range(5), "placed_in_test", os.path.relpath(tmp_path / "out put")
    )
    assert any((tmp_path / "out put" / "tables" / "placed_in_test").glob("*.parquet"))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_batch_is_idempotent(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, partition_by)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, key in ((0, "a"), (1, "b"), (1, "b")):
        table.append_batch(frame(spark, [(key, 1, 1)], ROW_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read_batches()) == [("a", 1, 1, 0), ("b", 1, 1, 1)]


def test_output_file_count_scales_with_partition_size(spark, tmp_path):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("key"),
        F.lit(1).alias("value"),
        F.when(F.col("id") % 100 == 0, 2).otherwise(1).alias("part"),
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        Table(spark, str(tmp_path / "table"), ROW_SCHEMA, "part").replace(skewed_df)
    large_part_files, small_part_files = (
        list(tmp_path.glob(f"table/part={part}/*.parquet")) for part in (1, 2)
    )
    assert len(large_part_files) >= 4 and len(small_part_files) == 1


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, "part")
    table.replace(frame(spark, [("a", 1, 1), ("b", 1, 2), ("c", 1, 2)], ROW_SCHEMA))
    unaffected_files = set(Path(table.path, "part=1").iterdir())
    table.upsert(frame(spark, [("b", 2, 2), ("d", 2, 3)], ROW_SCHEMA), replace_by_key)
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 1, 2),
        ("d", 2, 3),
    ]
    assert set(Path(table.path, "part=1").iterdir()) == unaffected_files


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_upsert_recovers_from_interrupted_copy_without_data_loss(
    spark, tmp_path, monkeypatch, partition_by
):
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, partition_by)
    table.replace(frame(spark, [("a", 1, 1), ("b", 1, 1)], ROW_SCHEMA))
    changes = frame(spark, [("b", 2, 1)], ROW_SCHEMA)

    def truncate_and_fail(self):
        self.replace(changes.limit(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_copy_staged", truncate_and_fail)
        table.upsert(changes, replace_by_key)
    table.upsert(changes, replace_by_key)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("b", 2, 1)]


def test_upsert_preserves_rows_in_null_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, "part")
    table.upsert(frame(spark, [("a", 1, None)], ROW_SCHEMA), replace_by_key)
    table.upsert(frame(spark, [("b", 2, None)], ROW_SCHEMA), replace_by_key)
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", 2, None)]


def test_failed_replace_preserves_current_snapshot(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), "id bigint")
    snapshot.replace(spark.range(1))
    snapshot.replace(snapshot.read().union(spark.range(1, 2)))
    with pytest.raises(SparkRuntimeException):
        snapshot.replace(
            snapshot.read().filter(F.assert_true(F.col("id") < 0).isNull())
        )
    assert collect_sorted_rows(snapshot.read()) == [(0,), (1,)]
    assert collect_sorted_rows(
        spark.read.parquet(get_current_version_path(spark, str(tmp_path)))
    ) == [(0,), (1,)]


def test_replayed_batch_starts_from_same_snapshot(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 0, 1, 2, 2):
        batch_df = spark.range(batch_id, batch_id + 1)
        snapshot.replace_in_batch(
            snapshot.before_batch(batch_id).union(batch_df), batch_id
        )
    assert collect_sorted_rows(snapshot.read()) == [(0,), (1,), (2,)]


def test_temporary_data_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with scratch.temporarily(spark.range(3)) as df:
        file_path = df.inputFiles()[0]
        assert df.count() == 3
        assert scratch.shared_root(spark).removeprefix("file:") in file_path
    assert not files.exists(spark, file_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))
