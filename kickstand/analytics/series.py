"""Time-series analytics over each station's status reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock
from kickstand.functions.measures import (
    BIKES_COLUMN,
    DOCKS_COLUMN,
    utilization,
    weighted_mean,
)
from kickstand.operators import quantiles
from kickstand.operators.rolling import with_rolling_stats
from kickstand.operators.smoothing import with_exponential_smoothing
from kickstand.operators.spreading import spread, repartition_for_aggregation


def compact_state_changes(status: DataFrame) -> DataFrame:
    """Collapse each run of consecutive reports with the same station state into one row."""
    state_columns = [BIKES_COLUMN, DOCKS_COLUMN, "is_renting", "is_returning"]
    return grains.REPORT_TIMELINE.runs(
        grains.with_status_date(grains.reports(status, *state_columns)), state_columns
    ).select(
        "station_id",
        F.col("run_first").alias("first_reported"),
        F.col("run_last").alias("last_reported"),
        *state_columns,
        F.col("run_rows").alias("reports"),
    )


def find_unavailable_periods(status: DataFrame) -> DataFrame:
    """Return the periods in which a station was closed, had no bikes or had no free docks."""
    episode_type = (
        F.when(F.col("is_renting") == 0, "closed")
        .when(F.col(BIKES_COLUMN) == 0, "empty")
        .when(F.col(DOCKS_COLUMN) == 0, "full")
    )
    complete_reports = grains.reports(
        status, "is_renting", BIKES_COLUMN, DOCKS_COLUMN
    ).dropna()
    labelled = complete_reports.select(
        *grains.REPORT_KEY, episode_type.alias("episode_type")
    )
    episodes = grains.REPORT_TIMELINE.runs(
        grains.with_status_date(labelled), ["episode_type"]
    )
    return episodes.filter(F.col("episode_type").isNotNull()).select(
        "station_id",
        F.timestamp_seconds("run_first").alias("started_at"),
        "episode_type",
        F.timestamp_seconds("run_next").alias("ended_at"),
        (F.col("run_next") - F.col("run_first")).alias("duration_seconds"),
        F.col("run_rows").alias("reports"),
    )


def resample_hourly(status: DataFrame, max_fill_hours: int = 3) -> DataFrame:
    """Resample station counts hourly, forward-filling reports less than `max_fill_hours` old."""
    first_hour = clock.floor_to_interval(
        F.col("last_reported") + (clock.SECONDS_PER_HOUR - 1), clock.SECONDS_PER_HOUR
    )
    reports = grains.usable(status).withColumn("first_hour", first_hour)
    reports = repartition_for_aggregation(reports, "station_id", "first_hour")
    offset_seconds = (
        F.col("last_reported") - F.col("first_hour") + clock.SECONDS_PER_HOUR
    )
    latest_reports = grains.get_latest_per_interval(
        reports,
        "first_hour",
        offset_seconds,
        "last_reported",
        BIKES_COLUMN,
        DOCKS_COLUMN,
    )
    superseded_at = F.lead("first_hour").over(
        Window.partitionBy("station_id").orderBy("first_hour")
    )
    fill_end = F.least(
        superseded_at, F.col("first_hour") + max_fill_hours * clock.SECONDS_PER_HOUR
    )
    hours = F.sequence(
        "first_hour",
        F.col("end") - clock.SECONDS_PER_HOUR,
        F.lit(clock.SECONDS_PER_HOUR),
    )
    resampled = latest_reports.withColumn("end", fill_end).withColumn(
        "hour", F.explode(hours)
    )
    return resampled.select(
        "station_id",
        F.timestamp_seconds("hour").alias("hour_start"),
        BIKES_COLUMN,
        DOCKS_COLUMN,
        (F.col("hour") - F.col("last_reported")).cast("int").alias("age_seconds"),
    )


def compute_service_levels(
    status: DataFrame, max_age_seconds: int = 2 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Compute time-weighted utilization and time empty, full or not renting per station and date.

    A report is valid until the next one, for at most `max_age_seconds`. It is replicated to every
    date it could overlap, so that each date can be computed independently.
    """
    report_time = F.col("last_reported")
    day_start = F.col("midnight")
    first_day, last_day = (
        clock.floor_to_interval(ts, clock.SECONDS_PER_DAY)
        for ts in (report_time, report_time + max_age_seconds - 1)
    )
    reports = grains.reports(status, BIKES_COLUMN, DOCKS_COLUMN, "is_renting")
    exploded = reports.withColumn(
        "midnight",
        F.explode(F.sequence(first_day, last_day, F.lit(clock.SECONDS_PER_DAY))),
    )
    next_report_time = F.lead(report_time).over(
        Window.partitionBy("station_id", "midnight").orderBy(report_time)
    )
    valid_to = F.least(
        next_report_time,
        report_time + max_age_seconds,
        day_start + clock.SECONDS_PER_DAY,
    )
    intervals = exploded.withColumns(
        {
            "seconds": valid_to - F.greatest(report_time, day_start),
            "rate": utilization(),
        }
    )

    def sum_seconds_at_zero(column: str) -> Column:
        return F.sum(F.when(F.col(column) == 0, F.col("seconds")).otherwise(0))

    service_levels = (
        intervals.filter(F.col("seconds") > 0)
        .groupBy("station_id", "midnight")
        .agg(
            clock.utc_date("midnight").alias("status_date"),
            F.sum("seconds").alias("covered_seconds"),
            sum_seconds_at_zero(BIKES_COLUMN).alias("empty_seconds"),
            sum_seconds_at_zero(DOCKS_COLUMN).alias("full_seconds"),
            sum_seconds_at_zero("is_renting").alias("not_renting_seconds"),
            weighted_mean("rate", "seconds").alias("avg_utilization"),
        )
    )
    return service_levels.drop("midnight")


def rolling_utilization(status: DataFrame) -> DataFrame:
    """Add the station's trailing 24-hour utilization statistics to each report."""
    reports = grains.compute_report_utilization(status)
    rolling_stats = with_rolling_stats(
        reports,
        "station_id",
        "last_reported",
        "utilization_rate",
        clock.SECONDS_PER_DAY,
    )
    return rolling_stats.withColumnsRenamed(
        {
            "trailing_count": "reports_24h",
            "trailing_mean": "avg_24h",
            "trailing_min": "min_24h",
            "trailing_max": "max_24h",
        }
    )


def smoothed_utilization(status: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smooth hourly utilization; the forecast is the previous smoothed value."""
    station_hours = grains.station_hours(status).filter(
        F.col("utilization_rate").isNotNull()
    )
    station_hours = spread(
        station_hours.select("station_id", "hour", "utilization_rate"), "station_id"
    )
    previous_smoothed = F.lag("smoothed").over(
        Window.partitionBy("station_id").orderBy("hour")
    )
    return with_exponential_smoothing(
        station_hours, "station_id", "hour", "utilization_rate", alpha
    ).select(
        "station_id",
        F.timestamp_seconds("hour").alias("hour_start"),
        "utilization_rate",
        "smoothed",
        previous_smoothed.alias("forecast"),
    )


def unusual_readings(status: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return reports whose bike count is outside Tukey's fences for their station and hour of day.

    Ranking and outlier detection share a single sort. A group has at most 3,600 reports per date,
    regardless of how many messages the station sends.
    """
    group_keys = ["station_id", "hour_of_day"]
    bikes = F.col(BIKES_COLUMN)
    reports = grains.reports(status, BIKES_COLUMN).dropna(subset=BIKES_COLUMN)
    reports = spread(
        reports.withColumn("hour_of_day", clock.utc_hour("last_reported")), *group_keys
    )
    ranked = quantiles.rank_histogram(
        reports.withColumn("frequency", F.lit(1)), group_keys, BIKES_COLUMN
    )
    group_window = Window.partitionBy(*group_keys)
    with_quartiles = ranked.withColumns(
        {
            "q1": quantiles.percentile(BIKES_COLUMN, 25).over(group_window),
            "q3": quantiles.percentile(BIKES_COLUMN, 75).over(group_window),
        }
    )
    margin = iqr_multiplier * (F.col("q3").cast("double") - F.col("q1"))
    outliers = with_quartiles.filter(
        (bikes < F.col("q1") - margin) | (bikes > F.col("q3") + margin)
    )
    return outliers.select(*grains.REPORT_KEY, "hour_of_day", BIKES_COLUMN, "q1", "q3")
