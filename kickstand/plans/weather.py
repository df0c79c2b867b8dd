"""Queries on weather and its relationship to utilization."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import weather
from kickstand.sources.dataset import Dataset


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather polls by date."""
    return weather.summarize_daily_weather(Dataset(spark, data_dir).weather_archive)


def hourly_weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest precipitation and cloudiness per hour from the responses' hourly forecasts."""
    return weather.get_latest_hourly_forecast(
        Dataset(spark, data_dir).weather_responses
    )


def status_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each report to the latest prior weather observation, with a one-hour tolerance."""
    dataset = Dataset(spark, data_dir)
    return weather.join_reports_with_weather(
        dataset.status_archive, dataset.weather_archive
    )


def align_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weather timestamps from New York time to UTC and match reports by 15-minute window."""
    dataset = Dataset(spark, data_dir)
    return weather.align_observations(
        dataset.weather_archive, dataset.status_archive, "America/New_York"
    )


def utilization_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization per five-degree temperature bucket, split by dry and wet hours."""
    dataset = Dataset(spark, data_dir)
    return weather.compute_utilization_by_weather(
        dataset.status_archive, dataset.weather_archive
    )


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each station's utilization to temperature."""
    dataset = Dataset(spark, data_dir)
    return weather.compute_temperature_sensitivity(
        dataset.status_archive, dataset.weather_archive
    )
