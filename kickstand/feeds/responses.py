"""Parse landed HTTP responses into feed records. Each step supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from kickstand.functions import tagged_json
from kickstand.functions.strict_json import (
    escape_numbers,
    unescape_numbers,
    with_parsed_object,
)
from kickstand.functions.tagged_json import as_number, as_string, get_field
from kickstand.sources.schemas import struct

MIN_HTTP_ERROR_STATUS = 400

# The fields of a published weather message.
WEATHER_MESSAGE_SCHEMA = (
    "location_name string, latitude double, longitude double, temperature double, "
    "wind_speed double, precipitation double, cloudiness int, timestamp string"
)

_STRING_TYPE = StringType()
_STRING_ARRAY_TYPE = ArrayType(_STRING_TYPE)
_STATION_BODY_SCHEMA = struct(data=struct(stations=_STRING_ARRAY_TYPE))
_TAGGED_STATION_BODY_SCHEMA = tagged_json.schema(
    data=tagged_json.schema(stations=_STRING_ARRAY_TYPE)
)
_TAGGED_WEATHER_BODY_SCHEMA = tagged_json.schema(
    current_weather=tagged_json.schema(
        time=_STRING_TYPE, temperature=_STRING_TYPE, windspeed=_STRING_TYPE
    ),
    hourly=tagged_json.schema(
        time=_STRING_ARRAY_TYPE,
        precipitation=_STRING_ARRAY_TYPE,
        cloudcover=_STRING_ARRAY_TYPE,
    ),
)


def is_successful() -> Column:
    """Return whether the HTTP status is not an error, or null if there was no response."""
    return F.col("http_status") < MIN_HTTP_ERROR_STATUS


def with_station_list(responses: DataFrame) -> DataFrame:
    """Add `stations`: data.stations as an array of JSON strings, or null if it is missing."""
    body = F.col("body")
    elements = F.col("_body.data.stations")
    # Spark returns objects as JSON but strings unquoted. In the rare case that the array may
    # contain a string, parse it again with type tags to find the elements that need requoting.
    all_look_like_objects = F.forall(elements, lambda element: element.startswith("{"))
    may_have_object_like_string = body.contains('"{') | body.contains('"\\u007')
    tagged = get_field(
        tagged_json.parse(body, _TAGGED_STATION_BODY_SCHEMA), "data", "stations"
    )
    stations = F.when(all_look_like_objects & ~may_have_object_like_string, elements)
    stations = stations.otherwise(F.zip_with(elements, tagged, _as_json))
    parsed = with_parsed_object(responses, "_body", body, _STATION_BODY_SCHEMA)
    return parsed.withColumn("stations", stations).drop("_body")


def extract_station_messages(responses: DataFrame) -> DataFrame:
    """Explode each successful response into one message per station, preserving all fields."""
    escaped = responses.filter(is_successful()).withColumn(
        "body", escape_numbers(F.col("body"))
    )
    elements = with_station_list(escaped).select(
        "poll_id", "fetched_at", F.posexplode("stations").alias("list_index", "message")
    )
    return _to_topic_records(
        elements.withColumn("message", unescape_numbers(F.col("message")))
    )


def with_weather_body(responses: DataFrame) -> DataFrame:
    """Parse the body into `current` and `hourly` columns, to be read with `tagged_json`."""
    parsed = with_parsed_object(
        responses, "_body", tagged_json.tag(F.col("body")), _TAGGED_WEATHER_BODY_SCHEMA
    )
    body = F.col("_body")
    body_columns = {
        "current": get_field(body, "current_weather"),
        "hourly": get_field(body, "hourly"),
    }
    return parsed.withColumns(body_columns).drop("_body")


def extract_weather_messages(responses: DataFrame) -> DataFrame:
    """Return one flat message per successful response that contains current weather.

    Precipitation and cloudiness come from the first hourly entry. If their arrays are missing or
    empty, precipitation defaults to 0 and cloudiness to null.
    """
    current = F.col("current")
    hourly = F.col("hourly")
    hourly_precip = get_field(hourly, "precipitation")
    hourly_cloud_cover = get_field(hourly, "cloudcover")
    precipitation = F.when(
        F.size(hourly_precip) > 0, as_number(F.get(hourly_precip, 0), "double")
    ).otherwise(0.0)
    record = F.struct(
        "location_name",
        "latitude",
        "longitude",
        as_number(get_field(current, "temperature"), "double").alias("temperature"),
        as_number(get_field(current, "windspeed"), "double").alias("wind_speed"),
        precipitation.alias("precipitation"),
        as_number(F.get(hourly_cloud_cover, 0), "int").alias("cloudiness"),
        as_string(get_field(current, "time")).alias("timestamp"),
    )
    valid_df = with_weather_body(responses.filter(is_successful())).filter(
        current.isNotNull()
    )
    message = F.to_json(record, {"ignoreNullFields": "false"})
    return _to_topic_records(
        valid_df.withColumns({"list_index": F.lit(0), "message": message})
    )


def explode_hourly_entries(responses: DataFrame) -> DataFrame:
    """Explode each successful response's hourly arrays by index. `time` is not validated."""
    hourly_arrays = [
        F.ifnull(get_field(F.col("hourly"), name), F.array()).alias(name)
        for name in ("time", "precipitation", "cloudcover")
    ]
    entries = with_weather_body(responses.filter(is_successful())).select(
        "location_name",
        "poll_id",
        F.posexplode(F.arrays_zip(*hourly_arrays)).alias("list_index", "entry"),
    )
    return entries.select(
        "location_name",
        "poll_id",
        "list_index",
        as_string(F.col("entry.time")).alias("time"),
        as_number(F.col("entry.precipitation"), "double").alias("precipitation"),
        as_number(F.col("entry.cloudcover"), "int").alias("cloudiness"),
    )


def _as_json(element: Column, tagged: Column) -> Column:
    array_json = F.to_json(F.array(element))
    quoted = F.substr(array_json, F.lit(2), F.length(array_json) - 2)
    is_string = tagged_json.json_type(tagged) == "string"
    return F.when(is_string, quoted).otherwise(F.ifnull(element, F.lit("null")))


def _to_topic_records(df: DataFrame) -> DataFrame:
    return df.select(
        "poll_id",
        "list_index",
        F.col("fetched_at").alias("received_at"),
        F.col("message").cast("binary").alias("value"),
    )
