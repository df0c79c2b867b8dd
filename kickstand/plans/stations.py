"""Station-level queries and time series over station status reports."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import estimates, series, stations
from kickstand.sources.dataset import Dataset

NETWORK_ZONE = "America/New_York"


def latest_status_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station and date."""
    return stations.get_latest_status_per_day(Dataset(spark, data_dir).status_archive)


def current_station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and metadata for every known station."""
    dataset = Dataset(spark, data_dir)
    return stations.build_station_snapshot(dataset.status_archive, dataset.info_archive)


def station_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's utilization over the full history, with its name and capacity."""
    dataset = Dataset(spark, data_dir)
    return stations.summarize_station_utilization(
        dataset.status_archive, dataset.info_archive
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean utilization by station, weekday and hour in the network's time zone."""
    return stations.build_weekly_profile(
        Dataset(spark, data_dir).status_archive, NETWORK_ZONE
    )


def station_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, location and capacity history with validity intervals."""
    return stations.build_description_history(Dataset(spark, data_dir).info_archive)


def station_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations added, removed or changed between consecutive snapshots of a service area."""
    return stations.diff_station_lists(Dataset(spark, data_dir).info_responses)


def hourly_station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's reports hourly, forward-filling gaps shorter than three hours."""
    return series.resample_hourly(Dataset(spark, data_dir).status_archive)


def time_weighted_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily service levels: time-weighted utilization and time empty, full or not renting."""
    return series.compute_service_levels(Dataset(spark, data_dir).status_archive)


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a station was closed, had no bikes or had no free docks."""
    return series.find_unavailable_periods(Dataset(spark, data_dir).status_archive)


def rolling_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its station's utilization over a trailing 24-hour window."""
    return series.rolling_utilization(Dataset(spark, data_dir).status_archive)


def smoothed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each station's hourly utilization as a simple forecast."""
    return series.smoothed_utilization(Dataset(spark, data_dir).status_archive)


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose bike count is an outlier for that station and hour."""
    return series.unusual_readings(Dataset(spark, data_dir).status_archive)


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the deduplicated reports for exploration."""
    return estimates.sample_reports(Dataset(spark, data_dir).status_archive)
