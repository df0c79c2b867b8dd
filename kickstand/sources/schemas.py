"""Explicit schemas for the three feeds and their storage formats."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A message's offset within its feed (higher is later) and its arrival time.
POSITION_SCHEMA = struct(msg_offset=LongType(), received_at=TimestampType())
MESSAGE_SCHEMA = StructType([*POSITION_SCHEMA, StructField("value", BinaryType())])

_POLL_SCHEMA = struct(
    poll_id=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)


@dataclass(frozen=True)
class Feed:
    """A feed's source label in multi-feed outputs, record schema and poll request schema."""

    source: str
    record: StructType
    request: StructType

    @property
    def archive(self) -> StructType:
        """Schema of the decoded messages."""
        return StructType([*POSITION_SCHEMA, *self.record])

    @property
    def response(self) -> StructType:
        """Schema of the raw HTTP responses."""
        return StructType([*_POLL_SCHEMA, *self.request])


# Field names and types match the feeds' wire format.
STATUS = Feed(
    "station_status",
    record=struct(
        station_id=StringType(),
        num_docks_available=IntegerType(),
        num_ebikes_available=IntegerType(),
        num_bikes_available=IntegerType(),
        num_bikes_disabled=IntegerType(),
        is_renting=IntegerType(),
        num_docks_disabled=IntegerType(),
        eightd_has_available_keys=BooleanType(),
        last_reported=LongType(),
        is_installed=IntegerType(),
        is_returning=IntegerType(),
    ),
    request=struct(area_id=LongType()),
)
INFO = Feed(
    "station_information",
    record=struct(
        station_id=StringType(),
        name=StringType(),
        lat=FloatType(),
        lon=FloatType(),
        capacity=IntegerType(),
    ),
    request=struct(area_id=LongType()),
)
WEATHER = Feed(
    "weather_data",
    record=struct(
        location_name=StringType(),
        timestamp=StringType(),
        longitude=FloatType(),
        latitude=FloatType(),
        cloudiness=IntegerType(),
        precipitation=FloatType(),
        wind_speed=FloatType(),
        temperature=FloatType(),
    ),
    request=struct(
        location_name=StringType(), latitude=DoubleType(), longitude=DoubleType()
    ),
)

# Canonical order for all per-feed tuples and arguments.
FEEDS = (STATUS, INFO, WEATHER)
