"""Weather summaries and the relationship between weather and utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.responses import explode_hourly_entries
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN
from kickstand.operators.asof import asof_join_series
from kickstand.operators.latest import get_latest_records
from kickstand.operators.lookup import LookupTable


def summarize_daily_weather(weather: DataFrame) -> DataFrame:
    """Return daily poll count, mean conditions and max precipitation, including duplicate polls."""
    by_date = grains.parse_weather_times(weather).groupBy("weather_date")
    return by_date.agg(
        F.count("*").alias("polls"),
        *(F.avg(name).alias(f"avg_{name}") for name in grains.WEATHER_COLUMNS),
        F.max("precipitation").alias("max_precipitation"),
    )


def get_latest_hourly_forecast(weather_responses: DataFrame) -> DataFrame:
    """Return the latest precipitation and cloudiness forecast for each location and hour.

    Polls repeat the same hours at the same list indexes. These are deduplicated first, so that
    only a few entries need timestamp validation and sorting.
    """
    value_columns = ["poll_id", "precipitation", "cloudiness"]
    latest_per_index = get_latest_records(
        explode_hourly_entries(weather_responses),
        ["location_name", "time", "list_index"],
        ["poll_id"],
        value_columns,
        F.count("*").alias("entries"),
    )
    latest_per_hour = get_latest_records(
        latest_per_index.withColumn(
            "hour_start", F.timestamp_seconds(clock.parse_iso_minute("time"))
        ),
        ["location_name", "time"],
        ["poll_id", "list_index"],
        ["hour_start", *value_columns],
        F.sum("entries").alias("entries"),
    )
    valid_forecasts = latest_per_hour.filter(F.col("hour_start").isNotNull())
    return valid_forecasts.select(
        "location_name", "hour_start", "entries", *value_columns
    )


def join_reports_with_weather(
    status: DataFrame, weather: DataFrame, max_age_seconds: int = clock.SECONDS_PER_HOUR
) -> DataFrame:
    """As-of join each report to the latest weather observation within `max_age_seconds`."""
    reports = grains.compute_report_utilization(status)
    observations = grains.deduplicate_observations(weather)
    joined = asof_join_series(
        reports, "last_reported", observations, "observed", max_age_seconds
    )
    return joined.select(
        *grains.REPORT_KEY,
        "utilization_rate",
        F.timestamp_seconds("observed").alias("weather_time"),
        *grains.WEATHER_COLUMNS,
        "precipitation",
    )


def align_observations(
    weather: DataFrame, status: DataFrame, zone: str = "UTC", window_seconds: int = 900
) -> DataFrame:
    """Convert observation timestamps from `zone` to UTC and match them to status reports.

    Each observation gets the report count and mean bike count for the `window_seconds` starting at
    its timestamp. Reports are pre-aggregated per second, so the join size does not grow with the
    number of stations.
    """
    parsed_weather = weather.withColumn("local", clock.parse_iso_minute("timestamp"))
    utc_time = clock.local_to_utc(F.col("local"), zone, F.col("received_at"))
    valid_weather = parsed_weather.withColumn("observed", utc_time).dropna(
        subset="observed"
    )
    value_columns = ["timestamp", "local", "temperature"]
    observations = get_latest_records(
        valid_weather, ["observed"], ["msg_offset"], value_columns
    )
    window_start = F.col("observed")
    window_end = F.col("observed") + window_seconds - 1
    buckets = F.array_distinct(
        F.array(
            clock.floor_to_interval(window_start, window_seconds),
            clock.floor_to_interval(window_end, window_seconds),
        )
    )

    per_second = grains.reports(status, BIKES_COLUMN).groupBy("last_reported")
    per_second = per_second.agg(
        F.count("*").alias("reports"),
        F.sum(BIKES_COLUMN).alias("bikes"),
        F.count(BIKES_COLUMN).alias("counted"),
    )
    report_time = F.col("last_reported")
    join_condition = (
        F.col("bucket") == clock.floor_to_interval(report_time, window_seconds)
    ) & report_time.between(window_start, window_end)
    joined = observations.withColumn("bucket", F.explode(buckets)).join(
        per_second, join_condition, "left"
    )
    return joined.groupBy(
        F.timestamp_seconds("observed").alias("weather_time"),
        F.col("timestamp").alias("local_time"),
        (F.col("local") - F.col("observed")).cast("int").alias("utc_offset_seconds"),
        "temperature",
    ).agg(
        F.ifnull(F.sum("reports"), F.lit(0)).alias("reports"),
        F.try_divide(F.sum("bikes"), F.sum("counted")).alias("avg_bikes"),
    )


def compute_utilization_by_weather(
    status: DataFrame, weather: DataFrame, band_width: int = 5
) -> DataFrame:
    """Compute utilization and the share of empty stations by temperature band and wet/dry flag."""
    station_hours = _join_station_hours_with_weather(
        status, weather, "temperature", "precipitation"
    )
    lower_bound = F.floor(F.col("temperature") / band_width) * float(band_width)
    grouped = station_hours.groupBy(
        lower_bound.try_cast("int").alias("temperature_band"),
        (F.col("precipitation") > 0).alias("is_wet"),
    )
    return grouped.agg(
        F.count("*").alias("station_hours"),
        F.count_distinct("hour").alias("distinct_hours"),
        F.avg("utilization_rate").alias("avg_utilization"),
        F.avg((F.col(BIKES_COLUMN) == 0).cast("int")).alias("empty_share"),
    )


def compute_temperature_sensitivity(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hourly utilization on temperature for each station."""
    y, x = "utilization_rate", "temperature"
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = F.when(x_varies, F.try_divide(F.covar_pop(y, x), F.var_pop(x)))
    correlation = F.try_divide(F.covar_pop(y, x), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    by_station = _join_station_hours_with_weather(status, weather, x).groupBy(
        "station_id"
    )
    return by_station.agg(
        F.count("*").alias("station_hours"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
    )


def _join_station_hours_with_weather(
    status: DataFrame, weather: DataFrame, *required_columns: str
) -> DataFrame:
    """Join station-hours to each hour's latest weather observation.

    Rows with a null utilization or a null in any of `required_columns` are dropped.
    """
    observations = grains.parse_weather_times(weather).withColumn(
        "hour", clock.floor_to_interval("observed", clock.SECONDS_PER_HOUR)
    )
    latest_per_hour = get_latest_records(
        observations, ["hour"], ["observed", "msg_offset"], required_columns
    ).dropna()
    station_hours = grains.station_hours(status).filter(
        F.col("utilization_rate").isNotNull()
    )
    return LookupTable(latest_per_hour, "hour").join(station_hours)
