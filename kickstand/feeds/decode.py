"""Decode raw topic messages into typed rows.

If a message is not a single JSON object, all schema fields are null. A field that is missing, has
the wrong JSON type or overflows its data type is null, and the other fields are unaffected. Fields
outside the schema are ignored. No message is ever dropped or causes a job to fail. The `fault`
column holds the first match among "empty", "malformed", "wrong_type" and "missing_key", or null if
the message is valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from kickstand.functions import clock, strict_json
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN
from kickstand.sources.frames import union_all
from kickstand.sources.schemas import FEEDS, INFO, MESSAGE_SCHEMA, STATUS, WEATHER, Feed
from kickstand.sources.topics import Topics

# The status fields that most jobs need. The parser skips the rest without converting them.
READING_FIELDS = ("station_id", "last_reported", BIKES_COLUMN, DOCKS_COLUMN)

# Fault values for messages that cannot be parsed as a JSON object.
PARSE_FAULTS = ("empty", "malformed")

REJECTED_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("reason", StringType())])


def decode_status(
    messages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse the status fields and add last_updated, status_hour, status_date and fault."""
    parsed = _parse_fields(messages, STATUS, fields)
    parsed = parsed.withColumn(
        "last_reported", clock.valid_epoch_or_null("last_reported")
    )
    return parsed.withColumns(
        {
            "last_updated": clock.format_utc("last_reported"),
            "status_hour": clock.utc_hour("last_reported"),
            "status_date": clock.utc_date("last_reported"),
            "fault": _fault_or_missing("station_id", "last_reported"),
        }
    )


def decode_info(messages: DataFrame) -> DataFrame:
    """Parse the station information fields and add the fault column."""
    return _parse_fields(messages, INFO).withColumn(
        "fault", _fault_or_missing("station_id")
    )


def decode_weather(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse the weather fields and add weather_hour, weather_date and fault.

    A `timestamp` in another time zone is converted to UTC, which all downstream steps assume. It
    becomes null if it is not a valid local time in that zone.
    """
    parsed = _parse_fields(messages, WEATHER)
    if zone != "UTC":
        utc_time = clock.local_to_utc(F.col("local"), zone, F.col("received_at"))
        utc_string = F.replace(
            F.left(clock.format_utc(utc_time), F.lit(16)), F.lit(" "), F.lit("T")
        )
        parsed = parsed.withColumn("local", clock.parse_iso_minute("timestamp"))
        parsed = parsed.withColumn("timestamp", utc_string).drop("local")
    parsed = parsed.withColumn("observed", clock.parse_iso_minute("timestamp"))
    return parsed.withColumns(
        {
            "weather_hour": clock.utc_hour("observed"),
            "weather_date": clock.utc_date("observed"),
            "fault": _fault_or_missing("observed"),
        }
    ).drop("observed")


def decode_topics(
    spark: SparkSession, topics: Topics, status_fields: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read and decode all messages in the three topics."""
    return (
        decode_status(topics.status.read(spark), status_fields),
        decode_info(topics.info.read(spark)),
        decode_weather(topics.weather.read(spark), topics.weather.zone),
    )


def to_quarantine_records(decoded: DataFrame) -> DataFrame:
    """Convert decoded messages to quarantine records with the raw bytes and rejection reason."""
    return decoded.select(*MESSAGE_SCHEMA.names, F.col("fault").alias("reason"))


def message_text() -> Column:
    """Return the message payload as a string, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col("value").cast("string"))


def union_with_source(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Union same-schema DataFrames from the three feeds, adding the feed name as `source`."""
    feed_dfs = zip(FEEDS, (status, info, weather))
    return union_all(
        df.withColumn("source", F.lit(feed.source)) for feed, df in feed_dfs
    )


def _parse_fields(
    messages: DataFrame, feed: Feed, field_names: Sequence[str] | None = None
) -> DataFrame:
    schema = StructType(
        [
            field
            for field in feed.record
            if field_names is None or field.name in field_names
        ]
    )
    payload = F.col("value").cast("string")
    record = F.col("_record")
    columns = {name: record[name] for name in schema.names}
    has_wrong_type = strict_json.has_type_mismatch(record)
    for field in schema:
        if field.dataType == StringType():
            columns[field.name] = strict_json.get_string_field(
                record, field.name, payload
            )
        elif field.dataType == FloatType():
            overflowed = F.abs(record[field.name]) == float("inf")
            columns[field.name] = F.when(~overflowed, record[field.name])
            has_wrong_type |= overflowed
    fault = (
        F.when(record.isNotNull(), F.when(has_wrong_type, "wrong_type"))
        .when(payload.rlike(r"\S"), "malformed")
        .otherwise("empty")
    )
    parsed = strict_json.with_parsed_object(messages, "_record", payload, schema)
    return parsed.withColumns({**columns, "fault": fault}).drop("_record")


def _fault_or_missing(*key_columns: str) -> Column:
    has_null_key = F.lit(False)
    for name in key_columns:
        has_null_key |= F.col(name).isNull()
    return F.coalesce("fault", F.when(has_null_key, "missing_key"))
