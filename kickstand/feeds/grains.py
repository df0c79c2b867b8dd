"""Reduce the feeds to one row per report, hour, date or station.

Every poll resends the same data, so nearly every job starts here. The reductions pre-aggregate
hot keys before the shuffle and limit downstream skew: regardless of input volume, a station has
at most one report per second, and 24 station-hours and one station-day per date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions import clock, geo
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization
from kickstand.operators.latest import get_latest_records
from kickstand.operators.spreading import repartition_for_aggregation
from kickstand.operators.timeline import Timeline

REPORT_KEY = ["station_id", "last_reported"]
REPORT_ORDER_COLUMNS = ["last_reported", "msg_offset"]
DESCRIPTION_COLUMNS = ["name", "lat", "lon", "capacity"]
WEATHER_COLUMNS = ["temperature", "wind_speed", "cloudiness"]

# A station's reports in time order. Times are whole seconds, so a slice has at most 86,400 rows.
REPORT_TIMELINE = Timeline("station_id", "last_reported", "status_date")

# Bits left in a positive bigint after reserving 17 for the second of the day.
_PACKED_OFFSET_BITS = 46


def drop_missing_station_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null station_id."""
    return df.filter(F.col("station_id").isNotNull())


def usable(status: DataFrame) -> DataFrame:
    """Return the status rows that have a station_id and a valid report time."""
    return drop_missing_station_ids(status).filter(
        clock.is_valid_epoch("last_reported")
    )


def with_status_date(status: DataFrame) -> DataFrame:
    """Derive status_date from last_reported, used to partition tables and `REPORT_TIMELINE`."""
    return status.withColumn("status_date", clock.utc_date("last_reported"))


def reports(status: DataFrame, *columns: str, placed: bool = False) -> DataFrame:
    """Deduplicate by station and report time, keeping the latest message.

    Set `placed` to skip repartitioning when the caller has already partitioned the input.
    """
    valid_df = (
        usable(status)
        if placed
        else repartition_for_aggregation(usable(status), *REPORT_KEY)
    )
    return get_latest_records(valid_df, REPORT_KEY, ["msg_offset"], columns)


def compute_report_utilization(status: DataFrame) -> DataFrame:
    """Return the utilization_rate of each deduplicated report."""
    utilization_df = status.withColumn("utilization_rate", utilization())
    return reports(utilization_df, "utilization_rate")


def get_latest_per_interval(
    status: DataFrame, interval_col: str, second: Column, *columns: str
) -> DataFrame:
    """Return `columns` from the latest row per station and interval.

    An interval must not exceed one day. `second` is the row's time in seconds within that day.
    """
    candidates = _select_latest_candidates(status, interval_col, second, columns)
    return get_latest_records(
        candidates, ["station_id", interval_col], REPORT_ORDER_COLUMNS, columns
    )


def station_hours(status: DataFrame) -> DataFrame:
    """Return the latest counts and utilization_rate per station and `hour` (epoch seconds)."""
    df = usable(status).withColumn(
        "hour", clock.floor_to_interval("last_reported", clock.SECONDS_PER_HOUR)
    )
    df = repartition_for_aggregation(df, "station_id", "hour")
    latest = get_latest_per_interval(
        df, "hour", _second_of_day(), BIKES_COLUMN, DOCKS_COLUMN
    )
    return latest.withColumn("utilization_rate", utilization())


def station_days(status: DataFrame, *columns: str) -> DataFrame:
    """Return the latest time, counts, utilization_rate and `columns` per station and status_date."""
    value_columns = ["last_reported", BIKES_COLUMN, DOCKS_COLUMN, *columns]
    latest = get_latest_per_interval(
        with_status_date(usable(status)),
        "status_date",
        _second_of_day(),
        *value_columns
    )
    return latest.withColumn("utilization_rate", utilization())


def get_latest_status(status: DataFrame, *columns: str) -> DataFrame:
    """Return each station's latest time and `columns`. Null or invalid times rank as oldest."""
    cleaned = drop_missing_station_ids(status).withColumn(
        "last_reported", clock.valid_epoch_or_null("last_reported")
    )
    value_columns = ["last_reported", *columns]
    candidates = _select_latest_candidates(
        with_status_date(cleaned), "status_date", _second_of_day(), value_columns
    )
    return get_latest_records(
        candidates, ["station_id"], REPORT_ORDER_COLUMNS, value_columns
    )


def latest_arrival_time(df: DataFrame) -> Column:
    """Return the maximum received_at in epoch seconds, used as a reproducible "now"."""
    return F.lit(df.agg(F.unix_seconds(F.max("received_at"))).first()[0]).cast("bigint")


def get_current_status(status: DataFrame, now: Column, *columns: str) -> DataFrame:
    """Like `get_latest_status`, but only consider reports with a valid time at or before `now`."""
    return get_latest_status(
        usable(status).filter(F.col("last_reported") <= now), *columns
    )


def _second_of_day() -> Column:
    return F.ifnull(F.pmod("last_reported", F.lit(clock.SECONDS_PER_DAY)), F.lit(0))


def _select_latest_candidates(
    status: DataFrame, interval_col: str, second: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the candidates for the latest row per station and interval, usually just one.

    Ranking by time and offset would make Spark sort every row. Packing both into one bigint allows
    a hash aggregate, which is twice as fast. Offset bits that do not fit go into the grouping key.
    """
    offset = F.col("msg_offset")
    low_bits = offset.bitwiseAND(2**_PACKED_OFFSET_BITS - 1)
    packed = status.withColumns(
        {
            "_high_bits": F.shiftright(offset, _PACKED_OFFSET_BITS),
            "_rank": F.shiftleft(second, _PACKED_OFFSET_BITS) + low_bits,
        }
    )
    return get_latest_records(
        packed,
        ["station_id", interval_col, "_high_bits"],
        ["_rank"],
        [*REPORT_ORDER_COLUMNS, *columns],
    )


def directory(info: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each station's latest information message."""
    return get_latest_records(
        drop_missing_station_ids(info), ["station_id"], ["msg_offset"], columns
    )


def get_geolocated_stations(info: DataFrame, *columns: str) -> DataFrame:
    """Return the directory of stations whose latest coordinates are valid."""
    return directory(info, "lat", "lon", *columns).filter(geo.is_valid_position())


def parse_weather_times(weather: DataFrame) -> DataFrame:
    """Add `observed` (epoch seconds) and weather_date, dropping rows with an invalid timestamp."""
    parsed = weather.withColumn("observed", clock.parse_iso_minute("timestamp"))
    parsed = parsed.filter(F.col("observed").isNotNull())
    return parsed.withColumn("weather_date", clock.utc_date("observed"))


def deduplicate_observations(weather: DataFrame) -> DataFrame:
    """Deduplicate by observation time, keeping the latest message."""
    value_columns = [*WEATHER_COLUMNS, "precipitation"]
    return get_latest_records(
        parse_weather_times(weather), ["observed"], ["msg_offset"], value_columns
    )


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Average the weather over all polls for each date, with status_date as the join key."""
    by_date = parse_weather_times(weather).groupBy(
        F.col("weather_date").alias("status_date")
    )
    return by_date.agg(*(F.avg(name).alias(name) for name in WEATHER_COLUMNS))


def aggregate_hourly_weather(parsed_weather: DataFrame) -> DataFrame:
    """Average parsed weather rows or deduplicated observations by clock `hour`."""
    by_hour = parsed_weather.groupBy(
        clock.floor_to_interval("observed", clock.SECONDS_PER_HOUR).alias("hour")
    )
    return by_hour.agg(*(F.avg(name).alias(name) for name in WEATHER_COLUMNS))
