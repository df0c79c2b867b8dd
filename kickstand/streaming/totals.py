"""Streaming aggregations over status messages. All use partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_status
from kickstand.functions import clock
from kickstand.functions.measures import (
    BIKES_COLUMN,
    DOCKS_COLUMN,
    availability_totals,
    utilization,
)
from kickstand.operators.latest import get_latest_records
from kickstand.sources.frames import cached, extend_schema
from kickstand.sources.scratch import materialize
from kickstand.sources.table import Snapshot
from kickstand.streaming.firsts import DeduplicatedTable
from kickstand.streaming.runner import (
    StreamJob,
    start_foreach_batch,
    start_upsert_stream,
)

_STATION_HOUR_SCHEMA = "station_id string, hour bigint, status_date date"
_HOURLY_TOTALS_SCHEMA = (
    "status_hour int, status_date date, active_stations bigint, total_bikes_available bigint, "
    "total_docks_available bigint"
)
_DAILY_WEATHER_SCHEMA = "avg_temperature double, avg_wind_speed double"


def start_latest_status(
    status: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain a table of each station's latest status and message count."""
    messages = grains.usable(decode_status(status, [*READING_FIELDS, "is_renting"]))
    value_columns = [
        "last_reported",
        "msg_offset",
        BIKES_COLUMN,
        DOCKS_COLUMN,
        "is_renting",
    ]
    message_count = F.count("*").alias("messages")
    latest_df = get_latest_records(
        messages,
        ["station_id"],
        grains.REPORT_ORDER_COLUMNS,
        value_columns,
        message_count,
    )
    return start_upsert_stream(latest_df, "station_id", output, "latest_status", every)


def start_sliding_utilization(
    status: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain network-wide utilization over one-hour windows that slide every 15 minutes.

    Late messages always count, so no window is ever finalized; state grows by four rows an hour.
    """
    rates = grains.usable(decode_status(status, READING_FIELDS)).withColumn(
        "rate", utilization()
    )
    window = F.window(F.timestamp_seconds("last_reported"), "1 hour", "15 minutes")
    windowed = rates.filter(F.col("rate").isNotNull()).groupBy(window)
    windowed = windowed.agg(
        F.count("*").alias("readings"),
        F.avg("rate").alias("avg_utilization"),
        F.min("rate").alias("min_utilization"),
        F.max("rate").alias("max_utilization"),
    )
    utilization_df = windowed.select(
        F.col("window.start").alias("span_start"), *windowed.columns[1:]
    )
    return start_upsert_stream(
        utilization_df, "span_start", output, "sliding_utilization", every
    )


def start_hourly_usage(
    status: DataFrame, weather: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain hourly totals and exact station counts for dates in the decoded `weather`.

    Streaming aggregations do not support exact distinct counts, so a station increments an hour's
    count only in the first batch where it appears for that hour. Totals are stored for all dates,
    so a date whose weather only becomes available after a restart still has complete totals.
    """
    spark = status.sparkSession
    column_renames = {name: f"avg_{name}" for name in grains.WEATHER_COLUMNS}
    daily_weather = materialize(
        grains.aggregate_daily_weather(weather).withColumnsRenamed(column_renames),
        "weather",
    )
    seen = DeduplicatedTable(
        spark, f"{output}/hourly_stations", _STATION_HOUR_SCHEMA, "hour"
    )
    totals = Snapshot(spark, f"{output}/hourly_totals", _HOURLY_TOTALS_SCHEMA)
    summary = Snapshot(
        spark,
        f"{output}/hourly_usage",
        extend_schema(_HOURLY_TOTALS_SCHEMA, _DAILY_WEATHER_SCHEMA),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour = clock.floor_to_interval("last_reported", clock.SECONDS_PER_HOUR).alias(
            "hour"
        )
        grouped = grains.with_status_date(batch_df).groupBy(
            "station_id", hour, "status_date"
        )
        batch_totals = grouped.agg(*availability_totals())
        with cached(batch_totals), cached(
            seen.unseen(grains.drop_missing_station_ids(batch_totals), batch_id)
        ) as new_station_hours:
            updated_totals = _update_hourly_totals(
                totals.before_batch(batch_id), batch_totals, new_station_hours
            )
            totals.replace_in_batch(updated_totals, batch_id)
            seen.append(new_station_hours, batch_id)
        summary.replace_in_batch(
            totals.read().join(daily_weather, "status_date"), batch_id
        )

    readings = (
        decode_status(status, READING_FIELDS)
        .select(*READING_FIELDS)
        .dropna(subset="last_reported")
    )
    query = start_foreach_batch(
        readings, process_batch, output, "hourly_usage", every, [seen.table]
    )
    return StreamJob(summary, [query])


def _update_hourly_totals(
    totals: DataFrame, batch_totals: DataFrame, new_station_hours: DataFrame
) -> DataFrame:
    station_counts = new_station_hours.select(
        "hour", "status_date", F.lit(1).alias("active_stations")
    )
    increments = batch_totals.withColumn("active_stations", F.lit(0))
    increments = increments.unionByName(station_counts, allowMissingColumns=True)
    increments = increments.withColumn("status_hour", clock.utc_hour("hour"))
    metric_columns = [
        "active_stations",
        "total_bikes_available",
        "total_docks_available",
    ]
    combined_df = totals.unionByName(increments.select(totals.columns))
    return combined_df.groupBy("status_hour", "status_date").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
