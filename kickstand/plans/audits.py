"""Data quality queries for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import estimates, quality
from kickstand.sources.dataset import Dataset


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped readings and fan-out of the three-way join per date."""
    return quality.compute_join_loss(*Dataset(spark, data_dir).archives)


def unmatched_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status station ids with no station information record, and each one's likely match."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unmatched_ids(dataset.status_archive, dataset.info_archive)


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count re-sent reports and reports with corrected counts per date."""
    return quality.count_corrections(Dataset(spark, data_dir).status_archive)


def capacity_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each station's counts did not sum to its point-in-time capacity."""
    dataset = Dataset(spark, data_dir)
    return quality.count_capacity_mismatches(
        dataset.status_archive, dataset.info_archive
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the raw feeds to reveal schema drift."""
    return quality.profile_fields(
        *(topic.read(spark) for topic in Dataset(spark, data_dir).topics)
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls and the records delivered by successful polls, per feed and hour."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_poll_health(
        dataset.status_responses, dataset.info_responses, dataset.weather_responses
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when an entire feed delivered no data for longer than its usual interval."""
    return quality.detect_outages(*Dataset(spark, data_dir).archives)


def feed_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag, duplicates and out-of-order arrivals for status readings."""
    return quality.compute_feed_lag(Dataset(spark, data_dir).status_archive)


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations as live, stale or no longer in the feed."""
    return quality.classify_station_health(Dataset(spark, data_dir).status_archive)


def approx_chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations that account for at least 2% of a date's status rows."""
    return estimates.find_heavy_hitter_stations(Dataset(spark, data_dir).status_archive)
