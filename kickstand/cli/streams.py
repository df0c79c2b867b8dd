"""Subcommands that consume the topics with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.feeds.decode import decode_info, decode_weather
from kickstand.sources.schemas import STATUS
from kickstand.sources.topics import Topic, stream_parquet
from kickstand.streaming import (
    alerts,
    closing,
    ingest,
    joins,
    refresh,
    scoring,
    sessions,
    totals,
)


def stream_export(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Export the three raw topics to durable storage."""
    streams = (topic.stream(spark) for topic in (status, info, weather))
    ingest.start_raw_export(*streams, output, every).wait()


def stream_ingest(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Decode status messages into a table partitioned by date."""
    ingest.start_ingest(status.stream(spark), output, every).wait()


def stream_first_arrivals(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Deduplicate reports and store the first arrival of each."""
    ingest.start_first_arrivals(status.stream(spark), output, every).wait()


def stream_latest(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Maintain the latest status for each station."""
    totals.start_latest_status(status.stream(spark), output, every).wait()


def stream_hourly(
    spark: SparkSession,
    status: Topic,
    weather: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Keep the hourly usage summary up to date."""
    decoded_weather = decode_weather(weather.read(spark), weather.zone)
    totals.start_hourly_usage(
        status.stream(spark), decoded_weather, output, every
    ).wait()


def stream_closed_hours(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Emit each hourly window's totals once, ten minutes after it ends."""
    closing.start_closed_hours(status.stream(spark), output, every).wait()


def stream_sliding(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Compute utilization over a one-hour window that slides every 15 minutes."""
    totals.start_sliding_utilization(status.stream(spark), output, every).wait()


def stream_sessions(
    spark: SparkSession, archive: str, output: str, every: str | None = None
) -> None:
    """Group each station's reports into sessions of uninterrupted reporting."""
    sessions.start_sessions(
        stream_parquet(spark, archive, STATUS.archive), output, every
    ).wait()


def stream_enrich(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Enrich each status message with station information and weather."""
    lookup_tables = _read_info_and_weather(spark, info, weather)
    joins.start_enrichment(status.stream(spark), *lookup_tables, output, every).wait()


def stream_weather_join(
    spark: SparkSession,
    status: Topic,
    weather: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Join the status and weather streams on 15-minute intervals."""
    streams = status.stream(spark), weather.stream(spark)
    joins.start_weather_join(*streams, output, every, weather.zone).wait()


def stream_alerts(
    spark: SparkSession, status: Topic, output: str, every: str | None = None
) -> None:
    """Raise and clear alerts for empty stations."""
    alerts.start_empty_alerts(status.stream(spark), output, every).wait()


def stream_score(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score each status message with a saved model."""
    lookup_tables = _read_info_and_weather(spark, info, weather)
    scoring.start_scoring(
        status.stream(spark), *lookup_tables, model, output, every
    ).wait()


def stream_refresh(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Score each status message with a model that is retrained when it drifts."""
    lookup_tables = _read_info_and_weather(spark, info, weather)
    refresh.start_refreshing_scoring(
        status.stream(spark), *lookup_tables, output, every
    ).wait()


def _read_info_and_weather(
    spark: SparkSession, info: Topic, weather: Topic
) -> tuple[DataFrame, DataFrame]:
    return decode_info(info.read(spark)), decode_weather(
        weather.read(spark), weather.zone
    )


COMMANDS = (
    stream_export,
    stream_ingest,
    stream_first_arrivals,
    stream_latest,
    stream_hourly,
    stream_closed_hours,
    stream_sliding,
    stream_sessions,
    stream_enrich,
    stream_weather_join,
    stream_alerts,
    stream_score,
    stream_refresh,
)
