"""Table maintenance queries that build a persisted table, update it and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import decode_status
from kickstand.jobs import rebuilds
from kickstand.jobs.history import StatusHistory
from kickstand.jobs.upserts import DailyUtilization, ReportTable, StationDirectory
from kickstand.operators.timeline import with_even_slices
from kickstand.sources.dataset import Dataset
from kickstand.sources.scratch import create_scratch_dir

_NUM_LOADS = 5


def station_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table of each station's last reading, metadata and mean weather."""
    archives = Dataset(spark, data_dir).archives
    return rebuilds.rebuild_station_days(
        *archives, create_scratch_dir(spark, "station-days")
    )


def compact_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the status history to the reports where a station's state changed."""
    status = Dataset(spark, data_dir).status_archive
    return rebuilds.rebuild_compact_history(
        status, create_scratch_dir(spark, "changes")
    )


def archive_status_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the topic on top of the archive and return per-date table statistics."""
    dataset = Dataset(spark, data_dir)
    history = StatusHistory(spark, create_scratch_dir(spark, "history"))
    history.seed(dataset.status_archive)
    history.start_load(dataset.topics.status.stream(spark)).wait()
    return history.inventory().drop("status_date", "first_offset", "data_files")


def merge_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five batches, compact their small files and return per-date table statistics."""
    history = StatusHistory(spark, create_scratch_dir(spark, "history"))
    messages = Dataset(spark, data_dir).topics.status.read(spark)
    messages = with_even_slices(messages, "msg_offset", _NUM_LOADS)
    for load_id in range(_NUM_LOADS):
        history.append(
            grains.usable(decode_status(messages.filter(F.col("slice") == load_id))),
            load_id,
        )
    history.merge_files()
    return history.inventory().drop("status_day", "added_rows")


def expire_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily station summaries from rollups of expired readings and the last week's readings."""
    dataset = Dataset(spark, data_dir)
    history = StatusHistory(spark, create_scratch_dir(spark, "history"))
    history.seed(grains.usable(dataset.status_archive))
    history.expire()
    history.append(
        grains.usable(decode_status(dataset.topics.status.read(spark))), load=0
    )
    history.expire()
    return history.station_days()


def merge_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status topic into the archived reports, keeping one row per station report."""
    dataset = Dataset(spark, data_dir)
    reports = ReportTable(spark, create_scratch_dir(spark, "reports"))
    reports.seed(dataset.status_archive)
    return reports.follow(dataset.topics.status.stream(spark)).wait()


def upsert_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the info topic into the archived metadata and return each station's current record."""
    dataset = Dataset(spark, data_dir)
    directory = StationDirectory(spark, create_scratch_dir(spark, "directory"))
    directory.seed(dataset.info_archive)
    return directory.follow(dataset.topics.info.stream(spark)).wait()


def refresh_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily utilization summary for the dates affected by new or late messages."""
    dataset = Dataset(spark, data_dir)
    summary = DailyUtilization(spark, create_scratch_dir(spark, "daily-utilization"))
    summary.seed(dataset.status_archive)
    return summary.follow(dataset.topics.status.stream(spark)).wait()
