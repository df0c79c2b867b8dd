"""Labelled examples and features for the utilization models.

Window functions here run over station-days or station-hours, so stations that report frequently
do not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock, draws
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization
from kickstand.operators.lookup import LookupTable
from kickstand.sources.scratch import materialize

# The daily model's features in vector order, mapped to their display names.
FEATURE_TITLES = {
    "temperature": "Temperature",
    "wind_speed": "Wind Speed",
    "cloudiness": "Cloudiness",
    "hour_of_day": "Hour of Day",
    "capacity": "Capacity",
}
DAILY_FEATURES = list(FEATURE_TITLES)
HOURLY_FEATURES = [*DAILY_FEATURES, "current_utilization"]


def feature_array() -> Column:
    """Return the daily features as one array column."""
    return F.array(*(F.col(name).cast("double") for name in DAILY_FEATURES)).alias(
        "features"
    )


def with_next_period(df: DataFrame, order_col: str, *columns: str) -> DataFrame:
    """Add a `next` struct with `columns` from the station's next available day or hour."""
    window = Window.partitionBy("station_id").orderBy(order_col)
    return df.withColumn("next", F.lead(F.struct(*columns)).over(window))


def build_next_row_examples(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join station-days to all of the station's information messages, labelled by the next row.

    A station's rows are ordered by date, then by information message. The join repeats each
    reading once per message, so only the last message's row is labelled from the next day; the
    others are labelled with their own reading. This allows the lead to be computed before the
    join fans out. `build_next_day_examples` has no such self-labelled rows.
    """
    info = materialize(
        info.select("station_id", "msg_offset", "name", "capacity"), "info"
    )
    lead_columns = [*grains.WEATHER_COLUMNS, "utilization_rate"]
    days = with_next_period(
        _join_station_days_with_weather(status, weather), "status_date", *lead_columns
    )
    last_offsets = info.groupBy("station_id").agg(
        F.max("msg_offset").alias("last_offset")
    )
    days = days.join(last_offsets, "station_id").select(
        "station_id",
        "status_date",
        "last_reported",
        "last_offset",
        *lead_columns,
        *(F.col("next")[name].alias(f"next_{name}") for name in lead_columns),
    )
    info_offset = F.col("msg_offset").alias("info_offset")
    messages = grains.drop_missing_station_ids(info).select(
        "station_id", info_offset, "name", "capacity"
    )
    joined = LookupTable(days, "station_id").join(messages, stored=True)

    def get_next_row_value(name: str) -> Column:
        is_last_message = F.col("info_offset") == F.col("last_offset")
        return (
            F.when(is_last_message, F.col(f"next_{name}"))
            .otherwise(F.col(name))
            .alias(name)
        )

    return joined.select(
        "station_id",
        "status_date",
        "info_offset",
        "name",
        *map(get_next_row_value, grains.WEATHER_COLUMNS),
        clock.utc_hour("last_reported").alias("hour_of_day"),
        clock.utc_weekday("last_reported").alias("day_of_week"),
        "capacity",
        get_next_row_value("utilization_rate"),
    ).filter(F.col("utilization_rate").isNotNull())


def build_next_day_examples(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Label each station-day from the station's next one, using that day's weather as the forecast.

    Rows with null features are retained; filter them with `model.has_all_features`.
    """
    lead_columns = ["status_date", *grains.WEATHER_COLUMNS, "utilization_rate"]
    days = with_next_period(
        _join_station_days_with_weather(status, weather), "status_date", *lead_columns
    )
    pairs = days.join(grains.directory(info, "capacity"), "station_id").select(
        "station_id",
        "status_date",
        F.col("next.status_date").alias("label_date"),
        *(f"next.{name}" for name in grains.WEATHER_COLUMNS),
        clock.utc_hour("last_reported").alias("hour_of_day"),
        "capacity",
        F.col("next.utilization_rate").alias("label"),
    )
    return pairs.filter(F.col("label").isNotNull())


def next_hour_examples(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Pair each station-hour with the utilization and weather of the next consecutive hour."""
    valid_hours = grains.station_hours(status).filter(
        F.col("utilization_rate").isNotNull()
    )
    pairs = with_next_period(
        valid_hours, "hour", "hour", "utilization_rate", BIKES_COLUMN
    )
    pairs = pairs.withColumn("next_hour", F.col("next.hour"))
    pairs = pairs.filter(F.col("next_hour") == F.col("hour") + clock.SECONDS_PER_HOUR)
    pairs = pairs.join(grains.directory(info, "capacity"), "station_id", "left")
    hourly_weather = grains.aggregate_hourly_weather(
        grains.parse_weather_times(weather)
    )
    hourly_weather = LookupTable(
        hourly_weather.withColumnRenamed("hour", "next_hour"), "next_hour"
    )
    return hourly_weather.join(pairs, "left").select(
        "station_id",
        F.timestamp_seconds("hour").alias("hour_start"),
        clock.utc_hour("hour").alias("hour_of_day"),
        clock.utc_weekday("hour").alias("day_of_week"),
        "capacity",
        *grains.WEATHER_COLUMNS,
        F.col("utilization_rate").alias("current_utilization"),
        F.col("next.utilization_rate").alias("next_utilization"),
        (F.col("next")[BIKES_COLUMN] == 0).alias("next_empty"),
    )


def build_next_hour_features(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build features for the `forecast_hour` that follows each station's current reading.

    That hour's weather is rarely available yet, so the hourly weather means are forward-filled.
    """
    current = grains.get_current_status(
        status, grains.latest_arrival_time(status), BIKES_COLUMN, DOCKS_COLUMN
    )
    current = current.join(grains.directory(info, "capacity"), "station_id", "left")
    forecast_hour = (
        clock.floor_to_interval("last_reported", clock.SECONDS_PER_HOUR)
        + clock.SECONDS_PER_HOUR
    )
    current = materialize(current.withColumn("hour", forecast_hour), "current")

    # The unpartitioned window stays small: one row per hour that has weather or needs a forecast.
    hourly_weather = grains.aggregate_hourly_weather(
        grains.parse_weather_times(weather)
    )
    hourly_weather = hourly_weather.join(
        current.select("hour").distinct(), "hour", "full"
    )
    window = Window.orderBy("hour")
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(window)
        for name in grains.WEATHER_COLUMNS
    }
    weather_lookup = LookupTable(hourly_weather.withColumns(forward_filled), "hour")
    return weather_lookup.join(current, stored=True).select(
        *grains.REPORT_KEY,
        F.timestamp_seconds("hour").alias("forecast_hour"),
        clock.utc_hour("last_reported").alias("hour_of_day"),
        "capacity",
        *grains.WEATHER_COLUMNS,
        utilization().alias("current_utilization"),
    )


class DailyFeatures:
    """Capacity and weather lookups for the daily model, computed once and reused across joins."""

    SCHEMA = "temperature double, wind_speed double, cloudiness double, hour_of_day int, capacity int"

    def __init__(self, info: DataFrame, weather: DataFrame):
        self._capacities = LookupTable(grains.directory(info, "capacity"), "station_id")
        self._conditions = LookupTable(
            grains.aggregate_daily_weather(weather), "status_date"
        )

    def add_to(self, readings: DataFrame) -> DataFrame:
        """Add status_date and the features to `readings`, with nulls for unmatched lookups."""
        df = grains.with_status_date(readings).withColumn(
            "hour_of_day", clock.utc_hour("last_reported")
        )
        return self._conditions.join(self._capacities.join(df, "left"), "left")


def assign_train_test_split(status: DataFrame) -> DataFrame:
    """Assign reports to a deterministic 80/20 train/test split."""
    reports = grains.usable(status).select(*grains.REPORT_KEY).distinct()
    keys = reports.select(
        "station_id", clock.format_utc("last_reported").alias("last_updated")
    )
    return keys.withColumn("is_test", draws.md5_bucket(*keys.columns, buckets=10) >= 8)


def _join_station_days_with_weather(status: DataFrame, weather: DataFrame) -> DataFrame:
    weather_lookup = LookupTable(grains.aggregate_daily_weather(weather), "status_date")
    return weather_lookup.join(grains.station_days(status))
