"""The joined data, system utilization and hourly usage tables.

These are defined over a many-to-many join of status and weather messages on date, so a date's sums
grow with the number of weather polls. The full join is never materialized: each side is
pre-aggregated and weighted by the other side's row count. See `fleet.build_hourly_snapshot` for
unweighted figures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization
from kickstand.operators.lookup import LookupTable
from kickstand.session import get_shuffle_partitions


def joined_data(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each distinct combination of reading, station description and same-date weather.

    The inputs are deduplicated before the joins, so the large result needs no further shuffle.
    """
    readings = grains.usable(status).select(*READING_FIELDS).distinct()
    readings = readings.select(
        "station_id",
        F.col(BIKES_COLUMN).alias("available_bikes"),
        F.col(DOCKS_COLUMN).alias("docks_available"),
        utilization().alias("utilization_rate"),
        clock.format_utc("last_reported").alias("last_updated"),
        clock.utc_date("last_reported").alias("status_date"),
    )
    descriptions = grains.drop_missing_station_ids(info).select(
        "station_id",
        F.col("name").alias("station_name"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "capacity",
    )
    observations = grains.parse_weather_times(weather).select(
        F.col("weather_date").alias("status_date"), *grains.WEATHER_COLUMNS
    )
    station_lookup = LookupTable(descriptions.distinct(), "station_id")
    if station_lookup.is_broadcast:
        # AQE would size partitions by their input and not account for the join fan-out.
        readings = readings.repartition(get_shuffle_partitions(status.sparkSession))
    joined = LookupTable(observations.distinct(), "status_date").join(
        station_lookup.join(readings)
    )
    return joined.select(
        *descriptions.columns,
        "available_bikes",
        "docks_available",
        "utilization_rate",
        "last_updated",
        *grains.WEATHER_COLUMNS,
    )


def system_utilization(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row of mean, max and min utilization and mean weather over the date join."""
    rate = utilization()
    daily_totals = status.groupBy(
        clock.utc_date("last_reported").alias("status_date")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(rate).alias("rate_sum"),
        F.count(rate).alias("rate_count"),
        F.max(rate).alias("rate_max"),
        F.min(rate).alias("rate_min"),
    )

    def compute_weighted_mean(metric: str, weight_column: str) -> Column:
        weight = F.col(weight_column).cast("double")
        total = F.col(f"{metric}_sum")
        count = F.col(f"{metric}_count")
        return F.try_divide(F.sum(total * weight), F.sum(count * weight))

    return daily_totals.join(_aggregate_weather_totals(weather), "status_date").agg(
        compute_weighted_mean("rate", "polls").alias("avg_utilization_rate"),
        F.max("rate_max").alias("max_utilization_rate"),
        F.min("rate_min").alias("min_utilization_rate"),
        *(
            compute_weighted_mean(name, "messages").alias(f"avg_{name}")
            for name in grains.WEATHER_COLUMNS
        ),
    )


def hourly_usage_summary(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Return distinct stations, poll-weighted bike and dock sums and weather per date and hour."""
    hourly_totals = status.groupBy(
        clock.utc_hour("last_reported").alias("status_hour"),
        clock.utc_date("last_reported").alias("status_date"),
    ).agg(
        F.count_distinct("station_id").alias("active_stations"),
        F.sum(BIKES_COLUMN).alias("bikes"),
        F.sum(DOCKS_COLUMN).alias("docks"),
    )
    return hourly_totals.join(_aggregate_weather_totals(weather), "status_date").select(
        "status_hour",
        "status_date",
        "active_stations",
        (F.col("bikes") * F.col("polls")).alias("total_bikes_available"),
        (F.col("docks") * F.col("polls")).alias("total_docks_available"),
        F.try_divide("temperature_sum", "temperature_count").alias("avg_temperature"),
        F.try_divide("wind_speed_sum", "wind_speed_count").alias("avg_wind_speed"),
    )


def _aggregate_weather_totals(weather: DataFrame) -> DataFrame:
    by_date = grains.parse_weather_times(weather).groupBy(
        F.col("weather_date").alias("status_date")
    )
    return by_date.agg(
        F.count("*").alias("polls"),
        *(F.sum(name).alias(f"{name}_sum") for name in grains.WEATHER_COLUMNS),
        *(F.count(name).alias(f"{name}_count") for name in grains.WEATHER_COLUMNS),
    )
