"""Queries for station inventory and rebalancing operations."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import operations
from kickstand.sources.dataset import Dataset


def truck_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer truck deliveries and collections from inventory changes too large to come from riders."""
    return operations.detect_truck_visits(Dataset(spark, data_dir).status_archive)


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's lost pickups while empty and lost returns while full."""
    return operations.estimate_unmet_demand(Dataset(spark, data_dir).status_archive)


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike transfers within each map zone to bring stations towards 50% full."""
    dataset = Dataset(spark, data_dir)
    return operations.plan_rebalancing_moves(
        dataset.status_archive, dataset.info_archive
    )


def doubtful_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations excluded from rebalancing as stale, out of service or implausible."""
    dataset = Dataset(spark, data_dir)
    return operations.get_station_inventory(
        dataset.status_archive, dataset.info_archive
    ).dropna(subset="doubt")
