"""Tests that compacting a stream's batch directories preserves rows, even when interrupted."""

import itertools
from contextlib import suppress
from pathlib import Path

import pytest

from kickstand.sources import files
from kickstand.sources.table import Table
from kickstand.sources.topics import FolderTopic
from kickstand.streaming import alerts, closing, ingest, joins
from kickstand.streaming.merging import MERGE_INTERVAL_CONF, BatchCompactor
from tests.feeder import TABLES, IncrementalTopicWriter
from tests.plain import assert_tables_equal, run_reference_query, frame
from tests.settings import overridden

ROW_SCHEMA = "value int, part int"
PARTITION_VALUES = (1, 1, None)


@pytest.fixture(autouse=True)
def merge_pairs(spark):
    with overridden(spark, {MERGE_INTERVAL_CONF: "2"}):
        yield


def run(table, batch_ids):
    compactor = BatchCompactor(table)
    for batch_id in batch_ids:
        compactor.before_batch(batch_id)
        table.append_batch(
            frame(
                table.spark, [(batch_id, part) for part in PARTITION_VALUES], ROW_SCHEMA
            ),
            batch_id,
        )


def assert_contains_exact_batches(table, batch_ids):
    """Assert that a plain Parquet read returns exactly the rows of the given batches."""
    actual = table.spark.read.parquet(table.path).select("value", "part").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        itertools.product(batch_ids, PARTITION_VALUES), key=str
    )


def list_batch_ids(path):
    return {
        int(batch_dir.name.partition("=")[2])
        for batch_dir in Path(path).rglob("batch_id=*")
    }


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compacts_only_batches_from_current_run(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "a table"), ROW_SCHEMA, partition_by)
    run(table, [0])
    previous_files = set(Path(table.path).rglob("*.parquet"))
    run(table, range(1, 6))
    assert_contains_exact_batches(table, range(6))
    assert list_batch_ids(table.path) == {0, 2, 4, 5}
    assert previous_files <= set(Path(table.path).rglob("*.parquet"))
    assert len([*Path(table.path).rglob("batch_id=4/*.parquet")]) == (
        2 if partition_by else 1
    )
    assert not any(Path(f"{table.path}.merging").iterdir())


@pytest.mark.parametrize("partition_by, moves", [(None, 3), ("part", 6)])
def test_compaction_recovers_from_interruption_after_any_rename(
    spark, tmp_path, monkeypatch, partition_by, moves
):
    def rename_and_interrupt(*args, rename=files.rename):
        rename(*args)
        if next(rename_counter) == interrupt_at:
            raise InterruptedError

    for interrupt_at in range(moves):
        table = Table(
            spark, str(tmp_path / str(interrupt_at)), ROW_SCHEMA, partition_by
        )
        rename_counter = itertools.count()
        with monkeypatch.context() as patch:
            patch.setattr(files, "rename", rename_and_interrupt)
            with pytest.raises(InterruptedError):
                run(table, range(3))
            # Interrupt the first restart too, as soon as it has restored one directory.
            rename_counter = itertools.count(interrupt_at)
            with suppress(InterruptedError):
                BatchCompactor(table).before_batch(2)
        run(table, [2])
        assert_contains_exact_batches(table, range(3))


def test_compaction_handles_empty_table_and_can_be_disabled(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, "part")
    compactor = BatchCompactor(table)
    for batch_id in range(3):
        compactor.before_batch(batch_id)
    with overridden(spark, {MERGE_INTERVAL_CONF: "0"}):
        run(table, range(3))
    assert list_batch_ids(table.path) == {0, 1, 2}


@pytest.mark.parametrize(
    "name, start, feeds",
    [
        ("stream_ingest_status", ingest.start_ingest, ["status"]),
        ("stream_drop_repeats", ingest.start_first_arrivals, ["status"]),
        ("stream_closed_hours", closing.start_closed_hours, ["status"]),
        ("stream_empty_alerts", alerts.start_empty_alerts, ["status"]),
        ("stream_status_weather_join", joins.start_weather_join, ["status", "weather"]),
    ],
)
def test_streams_continue_after_compaction(
    spark, tmp_path, awkward_data, name, start, feeds
):
    writer = IncrementalTopicWriter(spark, tmp_path)
    topics = [f"{feed}_topic" for feed in feeds]
    for topic, step in itertools.product(topics, range(3)):
        rows = TABLES[topic]
        writer.add(topic, rows[step * len(rows) // 3 : (step + 1) * len(rows) // 3])
    streams = [
        FolderTopic(writer.live.path(topic), 1).stream(spark) for topic in topics
    ]
    job = start(*streams, writer.output)
    expected = run_reference_query(name, awkward_data)
    assert_tables_equal(job.wait().select(*expected.schema.names), expected)
    assert list_batch_ids(writer.output) == {1, 2}
