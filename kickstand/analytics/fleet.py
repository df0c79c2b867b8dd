"""Network-wide aggregates by hour, date and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock
from kickstand.functions.measures import (
    BIKES_COLUMN,
    availability_totals,
    utilization,
    weighted_mean,
    weighted_stddev,
)


def build_hourly_snapshot(status: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute hourly totals, counting each station once, and join the same hour's weather."""
    by_hour = grains.station_hours(status).groupBy("hour")
    totals = by_hour.agg(F.count("*").alias("active_stations"), *availability_totals())
    hourly_weather = grains.aggregate_hourly_weather(
        grains.deduplicate_observations(weather)
    )
    return totals.join(hourly_weather, "hour", "left").select(
        F.timestamp_seconds("hour").alias("hour_start"),
        "active_stations",
        "total_bikes_available",
        "total_docks_available",
        utilization("total_bikes_available", "total_docks_available").alias(
            "utilization_rate"
        ),
        F.col("temperature").alias("avg_temperature"),
        F.col("wind_speed").alias("avg_wind_speed"),
    )


def compute_daily_fleet_mix(status: DataFrame) -> DataFrame:
    """Compute end-of-day fleet metrics: e-bike share, disabled equipment and stations in service."""
    flag_cols = ["is_installed", "is_renting", "is_returning"]
    sum_cols = {
        "bikes": BIKES_COLUMN,
        "ebikes": "num_ebikes_available",
        "disabled_bikes": "num_bikes_disabled",
        "disabled_docks": "num_docks_disabled",
    }
    station_days = grains.station_days(
        status, "eightd_has_available_keys", *flag_cols, *sum_cols.values()
    )
    is_installed, is_renting, is_returning = (F.col(flag) == 1 for flag in flag_cols)
    return (
        station_days.groupBy("status_date")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(is_installed & is_renting & is_returning).alias("in_service"),
            F.count_if("eightd_has_available_keys").alias("with_keys"),
            *(F.sum(column).alias(name) for name, column in sum_cols.items()),
        )
        .withColumn("electric_share", F.try_divide("ebikes", "bikes"))
    )


def daily_trend(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean, min, max and stddev of end-of-day station utilization for dates with weather.

    Each station is weighted by its number of information messages, which avoids the row fan-out
    of joining those messages directly.
    """
    weights = info.groupBy("station_id").agg(F.count("*").alias("weight"))
    rate_col = "utilization_rate"
    by_date = (
        grains.station_days(status).join(weights, "station_id").groupBy("status_date")
    )
    trend = by_date.agg(
        weighted_mean(rate_col, "weight").alias("average_docking_station_utilisation"),
        F.max(rate_col).alias("max_docking_station_utilisation"),
        F.min(rate_col).alias("min_docking_station_utilisation"),
        weighted_stddev(rate_col, "weight").alias(
            "std_dev_docking_station_utilisation"
        ),
    )
    return trend.join(
        grains.aggregate_daily_weather(weather).select("status_date"), "status_date"
    )


def build_usage_rollup(status: DataFrame) -> DataFrame:
    """Roll up report counts, distinct stations and utilization by hour, day, month and overall.

    Every grain is aggregated from one row per station and hour. An hour's row count is its distinct
    station count, so only the coarser grouping sets include the station id. Each station-day is in
    a single partition, so those sets shuffle at most one row per station and date.
    """
    rate_col = "utilization_rate"
    hour = clock.floor_to_interval("last_reported", clock.SECONDS_PER_HOUR).alias(
        "hour"
    )
    reports = grains.compute_report_utilization(status).withColumn(
        "day", clock.utc_date("last_reported")
    )
    station_hours = reports.repartition("station_id", "day").groupBy(
        "station_id", "day", hour
    )
    station_hours = station_hours.agg(
        F.count("*").alias("reports"),
        F.count(rate_col).alias("rated"),
        F.sum(rate_col).alias("rate_sum"),
        F.min(rate_col).alias("min_utilization"),
        F.max(rate_col).alias("max_utilization"),
    )
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in ("reports", "rated", "rate_sum")),
        F.min("min_utilization").alias("min_utilization"),
        F.max("max_utilization").alias("max_utilization"),
    ]
    grouping_sets = [
        ["hour"],
        ["day", "station_id"],
        ["month", "station_id"],
        ["station_id"],
    ]
    subtotals = (
        station_hours.withColumn("month", F.trunc("day", "month"))
        .groupingSets(grouping_sets, "hour", "day", "month", "station_id")
        .agg(F.count("*").alias("station_hours"), *rollup_aggs)
    )
    station_count = F.when(F.col("hour").isNotNull(), F.col("station_hours")).otherwise(
        1
    )
    labels = {
        "hour": F.substring_index(clock.format_utc("hour"), ":", 1),
        "day": F.col("day").cast("string"),
        "month": F.substring_index(F.col("month").cast("string"), "-", 2),
    }
    grain_exprs = [F.when(F.col(name).isNotNull(), name) for name in labels]
    periods = subtotals.groupBy(*labels).agg(
        F.sum(station_count).alias("active_stations"), *rollup_aggs
    )
    return periods.select(
        F.coalesce(*grain_exprs, F.lit("all")).alias("grain"),
        F.coalesce(*labels.values(), F.lit("all")).alias("period_label"),
        "reports",
        "active_stations",
        F.try_divide("rate_sum", "rated").alias("avg_utilization"),
        "min_utilization",
        "max_utilization",
    )


def compute_bike_deltas(status: DataFrame, *extra_count_cols: str) -> DataFrame:
    """Pair each report with the station's `previous` time and counts, dropping its first report.

    `change` is the bike count delta and `gap_seconds` is the time between the two. Reports with a
    null bike count or a null in any of `extra_count_cols` are dropped before pairing.
    """
    count_cols = [BIKES_COLUMN, *extra_count_cols]
    valid_reports = grains.with_status_date(
        grains.reports(status, *count_cols).dropna(subset=count_cols)
    )
    pairs = grains.REPORT_TIMELINE.with_previous(
        valid_reports, "last_reported", *count_cols
    )
    return pairs.filter(F.col("previous").isNotNull()).withColumns(
        {
            "change": F.col(BIKES_COLUMN).cast("bigint")
            - F.col("previous")[BIKES_COLUMN],
            "gap_seconds": F.col("last_reported") - F.col("previous.last_reported"),
        }
    )


def estimate_bike_flows(
    status: DataFrame, max_gap_seconds: int = 2 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Estimate hourly returns and pickups from deltas between reports at most `max_gap_seconds` apart."""
    deltas = compute_bike_deltas(status).filter(F.col("gap_seconds") <= max_gap_seconds)
    hour = clock.hour_start("last_reported").alias("hour_start")
    station_hours = deltas.groupBy("station_id", "status_date", hour).agg(
        F.count("*").alias("steps"),
        F.sum(F.greatest("change", F.lit(0))).alias("rises"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("falls"),
    )
    return station_hours.groupBy("hour_start").agg(
        F.sum("steps").alias("steps"),
        F.count("*").alias("stations"),
        F.sum("rises").alias("bikes_in"),
        F.sum("falls").alias("bikes_out"),
        (F.sum("rises") - F.sum("falls")).alias("net_flow"),
    )


def find_busiest_stations(
    status: DataFrame, info: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each date's `top_n` stations by bike turnover. Each task shuffles only its local top N."""
    by_station_day = compute_bike_deltas(status).groupBy("station_id", "status_date")
    turnover = by_station_day.agg(F.sum(F.abs("change")).alias("turnover"))
    rank_window = Window.partitionBy("status_date").orderBy(
        F.desc("turnover"), "station_id"
    )
    ranked = turnover.withColumn("place", F.row_number().over(rank_window))
    top_stations = ranked.filter(F.col("place") <= top_n)
    enriched = top_stations.join(grains.directory(info, "name"), "station_id", "left")
    return enriched.select("status_date", "place", "station_id", "name", "turnover")
