"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.feeds.decode import decode_info, decode_weather
from kickstand.forecasting.examples import build_next_day_examples
from kickstand.jobs.forecast import model_path, train_next_day_model
from kickstand.sources.dataset import Dataset
from kickstand.sources.schemas import STATUS
from kickstand.sources.scratch import create_scratch_dir
from kickstand.sources.topics import stream_parquet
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
from kickstand.streaming.replay import IMMEDIATE_TRIGGER, replay
from kickstand.streaming.runner import StreamJob

_REPLAY_STEPS = 3


def stream_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status messages into a typed table and quarantine the invalid ones."""
    return ingest.start_ingest(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    ).wait()


def stream_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all three raw topics and summarize the archive by feed and date."""
    streams = (topic.stream(spark) for topic in Dataset(spark, data_dir).topics)
    return ingest.summarize_raw_archive(
        ingest.start_raw_export(*streams, _create_output_dir(spark)).wait()
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station reports, keeping the first arrival of each."""
    job = ingest.start_first_arrivals(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    )
    return job.wait().drop("status_date")


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest status for each station."""
    return totals.start_latest_status(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    ).wait()


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly usage summary without inflating sums through weather join fan-out."""
    status = _stream_status(spark, data_dir)
    weather = _read_weather(spark, data_dir)
    return totals.start_hourly_usage(status, weather, _create_output_dir(spark)).wait()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's totals once, ten minutes after the hour ends."""
    return closing.start_closed_hours(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    ).wait()


def stream_sliding_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network utilization over a one-hour window that slides every 15 minutes."""
    return totals.start_sliding_utilization(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    ).wait()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports, splitting on gaps longer than two hours."""
    status = stream_parquet(
        spark, Dataset(spark, data_dir).path("status_archive"), STATUS.archive
    )
    return sessions.start_sessions(status, _create_output_dir(spark)).wait()


def stream_enrich_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each status message with station metadata and the weather for its date."""
    lookups = _read_info(spark, data_dir), _read_weather(spark, data_dir)
    return joins.start_enrichment(
        _stream_status(spark, data_dir), *lookups, _create_output_dir(spark)
    ).wait()


def stream_status_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed reading to streamed weather observations from the preceding 15 minutes."""
    weather = Dataset(spark, data_dir).topics.weather.stream(spark)
    return joins.start_weather_join(
        _stream_status(spark, data_dir), weather, _create_output_dir(spark)
    ).wait()


def stream_empty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a station runs out of bikes and another when bikes are available again."""
    return alerts.start_empty_alerts(
        _stream_status(spark, data_dir), _create_output_dir(spark)
    ).wait()


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archives, save it and use it to score incoming status messages."""
    dataset = Dataset(spark, data_dir)
    output = _create_output_dir(spark)
    train_next_day_model(build_next_day_examples(*dataset.archives), output)
    sources = (
        _stream_status(spark, data_dir),
        dataset.info_archive,
        _read_weather(spark, data_dir),
    )
    return scoring.start_scoring(*sources, model_path(output), output).wait()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through a scoring stream that retrains on drift and return its model log."""
    info = _read_info(spark, data_dir)
    weather = _read_weather(spark, data_dir)
    output = _create_output_dir(spark)

    def start_job(status: DataFrame) -> StreamJob:
        return refresh.start_refreshing_scoring(
            status, info, weather, output, IMMEDIATE_TRIGGER
        )

    replay(Dataset(spark, data_dir).topics.status.read(spark), _REPLAY_STEPS, start_job)
    return refresh.model_checks(spark, output).read_batches()


def _stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).topics.status.stream(spark)


def _read_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_info(Dataset(spark, data_dir).topics.info.read(spark))


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_weather(Dataset(spark, data_dir).topics.weather.read(spark))


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")
