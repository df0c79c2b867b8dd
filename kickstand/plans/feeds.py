"""Queries that publish, decode, validate and export the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import decode
from kickstand.feeds.responses import WEATHER_MESSAGE_SCHEMA
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN
from kickstand.jobs import export, publish, quarantine
from kickstand.sources.dataset import Dataset
from kickstand.sources.schemas import INFO, STATUS, WEATHER, Feed
from kickstand.sources.scratch import create_scratch_dir, own_schema
from kickstand.streaming.runner import await_queries


def decode_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw status messages into typed rows with the report time, hour and date."""
    decoded_df = decode.decode_status(
        Dataset(spark, data_dir).topics.status.read(spark)
    )
    time_cols = ["last_updated", "status_hour", "status_date"]
    return decoded_df.select("msg_offset", *STATUS.record.names, *time_cols)


def decode_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw station information messages into typed rows."""
    decoded_df = decode.decode_info(Dataset(spark, data_dir).topics.info.read(spark))
    return decoded_df.select("msg_offset", *INFO.record.names)


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw weather messages into typed rows with the observation hour and date."""
    decoded_df = decode.decode_weather(
        Dataset(spark, data_dir).topics.weather.read(spark)
    )
    return decoded_df.select(
        "msg_offset", *WEATHER.record.names, "weather_hour", "weather_date"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a parse error, type mismatch or missing key, and the rejection reason."""
    topics = Dataset(spark, data_dir).topics
    invalid_df = quarantine.validate_topics(
        spark, topics, create_scratch_dir(spark, "validation")
    )
    return invalid_df.select(
        "source", "msg_offset", "reason", decode.message_text().alias("message")
    )


def raw_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every raw message and its feed name to CSV, then read the export back."""
    topics = Dataset(spark, data_dir).topics
    return export.export_raw_feeds(spark, topics, create_scratch_dir(spark, "export"))


def csv_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the station records as CSV, load them into a named table and return its rows."""
    info_df = Dataset(spark, data_dir).info_archive
    with own_schema(spark) as schema:
        return export.export_station_table(
            info_df, create_scratch_dir(spark, "handover"), schema=schema
        )


def publish_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one status message per station in each landed response."""
    messages_df = _publish_and_read(
        spark, STATUS, Dataset(spark, data_dir).landings.status
    )
    return decode.decode_status(messages_df, decode.READING_FIELDS).select(
        "poll_id",
        "list_index",
        "message",
        "station_id",
        BIKES_COLUMN,
        DOCKS_COLUMN,
        "last_reported",
    )


def publish_station_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one information message per station in each landed response."""
    messages_df = _publish_and_read(spark, INFO, Dataset(spark, data_dir).landings.info)
    decoded_df = decode.decode_info(messages_df)
    return decoded_df.select("poll_id", "list_index", "message", *INFO.record.names)


def publish_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return flattened weather messages from the landed responses."""
    messages_df = _publish_and_read(
        spark, WEATHER, Dataset(spark, data_dir).landings.weather
    )
    decoded_df = messages_df.withColumn(
        "record", F.from_json("message", WEATHER_MESSAGE_SCHEMA)
    )
    return decoded_df.select("poll_id", "record.*", "message")


def _publish_and_read(spark: SparkSession, feed: Feed, landing_dir: str) -> DataFrame:
    output_dir = create_scratch_dir(spark, "publisher")
    topic = publish.get_default_topic(output_dir, feed)
    await_queries(
        [publish.start_publisher(spark, feed, landing_dir, topic, output_dir)]
    )
    return topic.read_published(spark).withColumn("message", decode.message_text())
