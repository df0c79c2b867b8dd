"""Network-wide time series and geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import estimates, fleet, geography
from kickstand.jobs.rebuilds import rebuild_station_sketches
from kickstand.sources.dataset import Dataset
from kickstand.sources.scratch import create_scratch_dir


def hourly_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bike and dock totals joined with weather, counting each station once."""
    dataset = Dataset(spark, data_dir)
    return fleet.build_hourly_snapshot(dataset.status_archive, dataset.weather_archive)


def fleet_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the end-of-day fleet: e-bike share, disabled equipment and stations in service."""
    return fleet.compute_daily_fleet_mix(Dataset(spark, data_dir).status_archive)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up utilization and distinct station counts by hour, day, month and grand total."""
    return fleet.build_usage_rollup(Dataset(spark, data_dir).status_archive)


def bike_flow_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly pickups and returns from changes in station bike counts."""
    return fleet.estimate_bike_flows(Dataset(spark, data_dir).status_archive)


def busiest_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by bike turnover for each date."""
    dataset = Dataset(spark, data_dir)
    return fleet.find_busiest_stations(dataset.status_archive, dataset.info_archive)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per date and trailing week from stored daily sketches."""
    status_df = Dataset(spark, data_dir).status_archive
    sketches_df = rebuild_station_sketches(
        status_df, create_scratch_dir(spark, "sketches")
    )
    return estimates.active_stations(sketches_df)


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide utilization quantiles for each hour."""
    return estimates.estimate_utilization_quantiles(
        Dataset(spark, data_dir).status_archive
    )


def map_cell_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bikes, docks and utilization by date and 0.01-degree grid cell."""
    dataset = Dataset(spark, data_dir)
    return geography.compute_cell_utilization(
        dataset.status_archive, dataset.info_archive
    )


def nearest_stations_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three nearest neighbours with available bikes within 1 km of each station."""
    dataset = Dataset(spark, data_dir)
    return geography.find_nearest_with_bikes(
        dataset.status_archive, dataset.info_archive
    )


def station_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into neighbourhoods: connected components with edges of at most 500 metres."""
    return geography.find_walkable_neighborhoods(Dataset(spark, data_dir).info_archive)
