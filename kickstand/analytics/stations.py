"""Station-level views: current state, typical utilization and description history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import decode_info
from kickstand.feeds.responses import is_successful, with_station_list
from kickstand.functions import clock
from kickstand.functions.measures import (
    BIKES_COLUMN,
    DOCKS_COLUMN,
    utilization,
    weighted_mean,
    weighted_stddev,
)
from kickstand.operators import quantiles
from kickstand.operators.lookup import LookupTable
from kickstand.operators.timeline import Timeline, with_even_slices
from kickstand.sources.schemas import STATUS
from kickstand.sources.scratch import materialize


def get_latest_status_per_day(status: DataFrame) -> DataFrame:
    """Return the latest message per station and date, with all status fields."""
    columns = ["msg_offset", *STATUS.record.names]
    station_days = grains.station_days(
        status, *(name for name in columns if name != "station_id")
    )
    return station_days.select("status_date", *columns)


def build_station_day_facts(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each station's last reading per date to its latest description and the mean weather."""
    descriptions = grains.directory(info, *grains.DESCRIPTION_COLUMNS)
    station_days = grains.station_days(status).join(descriptions, "station_id")
    weather_lookup = LookupTable(grains.aggregate_daily_weather(weather), "status_date")
    return weather_lookup.join(station_days).select(
        "station_id",
        "status_date",
        F.col("name").alias("station_name"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "capacity",
        F.col(BIKES_COLUMN).alias("available_bikes"),
        F.col(DOCKS_COLUMN).alias("docks_available"),
        "utilization_rate",
        clock.format_utc("last_reported").alias("last_updated"),
        clock.utc_hour("last_reported").alias("hour_of_day"),
        *grains.WEATHER_COLUMNS,
    )


def build_station_snapshot(status: DataFrame, info: DataFrame) -> DataFrame:
    """Return the latest status and description of every station present in either feed."""
    latest_status = grains.get_latest_status(
        status, BIKES_COLUMN, DOCKS_COLUMN, "is_renting"
    )
    descriptions = grains.directory(info, *grains.DESCRIPTION_COLUMNS).withColumn(
        "in_info", F.lit(True)
    )
    snapshot = descriptions.join(
        latest_status.withColumn("in_status", F.lit(True)), "station_id", "full"
    )
    known_from = (
        F.when(F.col("in_info").isNull(), "status_only")
        .when(F.col("in_status").isNull(), "info_only")
        .otherwise("both")
    )
    snapshot = snapshot.withColumns(
        {"utilization_rate": utilization(), "known_from": known_from}
    )
    return snapshot.drop("in_info", "in_status")


def summarize_station_utilization(status: DataFrame, info: DataFrame) -> DataFrame:
    """Summarize each station's utilization over all its reports, including the exact median."""
    rate_column = "utilization_rate"
    histogram = quantiles.build_histogram(
        grains.compute_report_utilization(status), ["station_id"], rate_column
    )
    summary = histogram.groupBy("station_id").agg(
        F.sum("frequency").alias("reports"),
        weighted_mean(rate_column, "frequency").alias("avg_utilization"),
        F.min(rate_column).alias("min_utilization"),
        F.max(rate_column).alias("max_utilization"),
        quantiles.median(rate_column).alias("median_utilization"),
        weighted_stddev(rate_column, "frequency").alias("stddev_utilization"),
    )
    enriched = summary.join(
        grains.directory(info, "name", "capacity"), "station_id", "left"
    )
    return enriched.select("station_id", "name", "capacity", *summary.columns[1:])


def build_weekly_profile(status: DataFrame, zone: str) -> DataFrame:
    """Aggregate each station's reports by local weekday and hour in the given time zone."""
    local_time = clock.utc_to_local("last_reported", zone)
    grouped = grains.reports(status, BIKES_COLUMN, DOCKS_COLUMN).groupBy(
        "station_id",
        clock.utc_weekday(local_time).alias("day_of_week"),
        clock.utc_hour(local_time).alias("hour_of_day"),
    )
    return grouped.agg(
        F.count("*").alias("reports"),
        F.avg(utilization()).alias("avg_utilization"),
        F.avg(BIKES_COLUMN).alias("avg_bikes"),
    )


def build_description_history(info: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station descriptions from the repeated station lists."""
    messages = with_even_slices(grains.drop_missing_station_ids(info), "msg_offset")
    arrival = F.struct("msg_offset", "received_at").alias("arrival")
    messages = messages.select(
        "station_id", "slice", arrival, *grains.DESCRIPTION_COLUMNS
    ).distinct()
    versions = Timeline("station_id", "arrival", "slice").runs(
        messages, grains.DESCRIPTION_COLUMNS
    )
    versions = materialize(versions, "versions").withColumn("one", F.lit(1))
    timeline = Timeline("station_id", "run_first", "slice")
    return timeline.with_running(versions, "version_no", "sum", "one").select(
        "station_id",
        F.col("version_no").cast("int"),
        *grains.DESCRIPTION_COLUMNS,
        F.col("run_first.received_at").alias("valid_from"),
        F.col("run_next.received_at").alias("valid_to"),
        F.col("run_rows").alias("messages"),
    )


def diff_station_lists(info_responses: DataFrame) -> DataFrame:
    """Return stations added, removed or changed between a service area's consecutive lists.

    Failed and empty responses are ignored, so an outage never marks a station as removed.
    """
    listed_stations = materialize(
        _extract_listed_stations(info_responses), "station-lists"
    )
    is_later_poll = F.col("poll_id") == F.col("later_poll")
    compared = (
        grains.drop_missing_station_ids(listed_stations)
        .join(_pair_consecutive_polls(listed_stations), "poll_id")
        .groupBy("later_poll", "station_id", "area_id")
        .agg(
            F.max_by("description", F.when(~is_later_poll, F.col("place"))).alias(
                "old"
            ),
            F.max_by("description", F.when(is_later_poll, F.col("place"))).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        F.col("later_poll").alias("poll_id"),
        "station_id",
        "area_id",
        change_type.alias("change_type"),
        old["capacity"].alias("old_capacity"),
        new["capacity"].alias("new_capacity"),
    )


def _extract_listed_stations(info_responses: DataFrame) -> DataFrame:
    station_lists = with_station_list(info_responses.filter(is_successful()))
    exploded = station_lists.select(
        "area_id", "poll_id", F.posexplode("stations").alias("place", "value")
    )
    description = F.struct(*grains.DESCRIPTION_COLUMNS).alias("description")
    return decode_info(exploded).select(
        "area_id", "poll_id", "place", "station_id", description
    )


def _pair_consecutive_polls(listed_stations: DataFrame) -> DataFrame:
    """Map each poll after an area's first (`later_poll`) to its own and the previous poll_id."""
    polls = listed_stations.filter(F.col("place") == 0).select("area_id", "poll_id")
    timeline = Timeline("area_id", "poll_id", "slice")
    pairs = timeline.with_previous(with_even_slices(polls, "poll_id"), "poll_id")
    return pairs.filter(F.col("previous").isNotNull()).select(
        F.col("poll_id").alias("later_poll"),
        F.explode(F.array("previous.poll_id", "poll_id")).alias("poll_id"),
    )
