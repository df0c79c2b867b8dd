"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# 9999-12-31 23:59:59 UTC, the maximum valid timestamp.
MAX_EPOCH_SECONDS = 253_402_300_799

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_valid_epoch(seconds: Column | str) -> Column:
    """Return whether the value is in the years 1970 to 9999. Supports Parquet filter pushdown."""
    return _to_column(seconds).between(0, MAX_EPOCH_SECONDS)


def valid_epoch_or_null(seconds: Column | str) -> Column:
    """Return the value if it is a valid epoch time, otherwise null."""
    return F.when(is_valid_epoch(seconds), _to_column(seconds))


def floor_to_interval(seconds: Column | str, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`."""
    return _to_column(seconds) - F.pmod(seconds, F.lit(interval_seconds))


def hour_start(seconds: Column | str) -> Column:
    """Return the start of the hour as a timestamp."""
    return F.timestamp_seconds(floor_to_interval(seconds, SECONDS_PER_HOUR))


def utc_date(seconds: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(
        F.floor(_to_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def utc_hour(seconds: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_weekday(seconds: Column | str) -> Column:
    """Return the UTC day of the week, from 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(utc_date(seconds))


def format_utc(seconds: Column | str) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + _to_column(seconds).cast("interval second")).cast("string")


def utc_to_local(seconds: Column | str, zone: str) -> Column:
    """Shift epoch seconds by the zone's UTC offset so the functions above return local time."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def parse_iso_minute(text: Column | str) -> Column:
    """Parse a yyyy-MM-ddTHH:mm string to epoch seconds, returning null for invalid input."""
    text = _to_column(text)
    instant = F.concat(text, F.lit(":00Z")).try_cast("timestamp")
    return F.when(text.rlike(_ISO_MINUTE_PATTERN), F.unix_seconds(instant))


def local_to_utc(local_seconds: Column, zone: str, received_at: Column) -> Column:
    """Invert `utc_to_local`, returning null for nonexistent local times, such as in a DST gap.

    An ambiguous local time resolves to the later instant, unless that is after `received_at`.
    """

    def convert_with_offset_at(reference_time: Column) -> Column:
        instant = local_seconds - (utc_to_local(reference_time, zone) - reference_time)
        return F.when(utc_to_local(instant, zone) == local_seconds, instant)

    candidates = convert_with_offset_at(
        local_seconds - SECONDS_PER_DAY
    ), convert_with_offset_at(local_seconds + SECONDS_PER_DAY)
    later = F.greatest(*candidates)
    return F.when(later <= F.unix_seconds(received_at), later).otherwise(
        F.least(*candidates)
    )
