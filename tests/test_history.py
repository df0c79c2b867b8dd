"""Tests for status history loading, compaction and expiry, including interrupted commits."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kickstand.feeds.decode import decode_status
from kickstand.jobs.history import StatusHistory
from kickstand.sources.listed import FileManifest
from kickstand.sources.table import Snapshot
from tests.feeder import IncrementalTopicWriter
from tests.made_up import START_EPOCH_SECONDS, message
from tests.plain import frame


def messages(load, days):
    """Build one synthetic status message per given day, all received on the latest day."""
    return [
        message(
            100 * load + day,
            START_EPOCH_SECONDS + 86_400 * max(days),
            station_id="a",
            last_reported=START_EPOCH_SECONDS + 86_400 * day,
            num_bikes_available=load,
        )
        for day in days
    ]


def append(history, load, days):
    rows = [tuple(msg.values()) for msg in messages(load, days)]
    raw_df = frame(
        history.files.spark,
        rows,
        "msg_offset bigint, received_at timestamp, value binary",
    )
    history.append(decode_status(raw_df), load)


def build_first_day_filter():
    return F.col("status_date") == date(2023, 10, 30)


def interrupt_before_commit(monkeypatch, operation):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "_point_to", interrupt)
        operation()


def test_compaction_is_idempotent_and_preserves_rows_even_if_interrupted(
    spark, tmp_path, monkeypatch
):
    history = StatusHistory(spark, str(tmp_path))
    for load, days in enumerate([(0, 1), (1, 2), (1, 2)]):
        append(history, load, days)
    expected = sorted(history.read().collect())
    first_day_df = history.read(build_first_day_filter())
    interrupt_before_commit(monkeypatch, history.merge_files)
    assert sorted(history.read().collect()) == expected

    history.merge_files()
    compacted_files = set(history.read().inputFiles())
    assert sorted(history.read().collect()) == expected
    assert (
        len(compacted_files) == 3 and set(first_day_df.inputFiles()) < compacted_files
    )
    assert history.files.unlisted().count() == 2
    history.merge_files()
    append(history, 2, (1, 2))
    assert set(history.read().inputFiles()) == compacted_files


def test_compaction_reports_but_does_not_delete_files_from_previous_runs(
    spark, tmp_path
):
    for load in range(2):
        append(StatusHistory(spark, str(tmp_path)), load, [0])
    history = StatusHistory(spark, str(tmp_path))
    history.merge_files(target_bytes=100)
    assert len(history.read().inputFiles()) == 2
    history.merge_files()
    assert (len(history.read().inputFiles()), history.files.unlisted().count()) == (
        1,
        2,
    )


def test_expiry_preserves_daily_aggregates_and_includes_late_rows(
    spark, tmp_path, monkeypatch
):
    def get_daily_stats():
        return [row[2:] for row in sorted(history.station_days().collect())]

    history = StatusHistory(spark, str(tmp_path))
    append(history, 1, (0, 1, 8))
    interrupt_before_commit(monkeypatch, history.expire)
    assert get_daily_stats() == [(1, 1, 1, 1, 1)] * 3
    retained_files = set(history.read(~build_first_day_filter()).inputFiles())
    for _ in range(2):
        history.expire()
        append(history, 4, [0])
    assert get_daily_stats() == [(2, 0, 1, 4, 2.5), (1, 1, 1, 1, 1), (1, 1, 1, 1, 1)]
    assert set(history.read().inputFiles()) == retained_files
    assert not list(tmp_path.rglob("part=2023-10-30/*.parquet"))


def test_load_reads_only_files_with_overlapping_offsets(spark, tmp_path, monkeypatch):
    writer = IncrementalTopicWriter(spark, tmp_path)
    file_counts = []

    def read_spy(self, entries, schema, read=FileManifest.read):
        file_counts.append(entries.count())
        return read(self, entries, schema)

    monkeypatch.setattr(FileManifest, "read", read_spy)
    history = StatusHistory(spark, writer.output)
    for load, days in [(0, (0, 1)), (1, (0, 1)), (0, [1])]:
        writer.add("status_topic", messages(load, days))
        history.start_load(writer.stream()).queries[0].awaitTermination()
    assert file_counts == [0, 0, 1]
    assert history.read().count() == 4
