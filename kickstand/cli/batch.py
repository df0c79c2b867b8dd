"""Subcommands for publishing, reporting, forecasting and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from kickstand import plans
from kickstand.analytics import fleet
from kickstand.feeds.decode import READING_FIELDS, decode_topics
from kickstand.forecasting.examples import build_next_day_examples, next_hour_examples
from kickstand.jobs import rebuilds, upserts
from kickstand.jobs.export import export_raw_feeds, export_station_table
from kickstand.jobs.forecast import (
    write_next_hour_forecasts,
    forecast_stations,
    run_forecast,
    run_next_hour_forecast,
    run_tuning,
)
from kickstand.jobs.history import StatusHistory
from kickstand.jobs.publish import publish_and_report, start_publisher
from kickstand.jobs.quarantine import validate_topics
from kickstand.jobs.usage import (
    export_sql,
    sort_for_display,
    register_feed_views,
    run_usage_report,
)
from kickstand.sources.dataset import Dataset, LandingZones
from kickstand.sources.handover import Database, write_csv
from kickstand.sources.schemas import FEEDS, INFO, STATUS, Feed
from kickstand.sources.topics import Topic, Topics
from kickstand.streaming.runner import await_queries

FEEDS_BY_NAME = dict(zip(Topics._fields, FEEDS))


def publish(
    spark: SparkSession,
    feed: str,
    responses: str,
    topic: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Publish a feed's responses from the landing zone to its topic."""
    await_queries(
        [start_publisher(spark, FEEDS_BY_NAME[feed], responses, topic, output, every)]
    )


def usage(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    output: str,
    jdbc_url: str | None = None,
    jdbc_connections: int = Database.connections,
) -> None:
    """Overwrite the joined data, system utilization and hourly usage tables."""
    database = Database(jdbc_url, jdbc_connections) if jdbc_url else None
    tables = run_usage_report(spark, Topics(status, info, weather), output, database)
    for name, table in tables.items():
        sort_for_display(name, table).show(truncate=False)


def responses_to_usage(spark: SparkSession, landings: list[str], output: str) -> None:
    """Publish all three feeds, then run the usage job on them."""
    publish_and_report(spark, LandingZones(*landings), output)


def export(
    spark: SparkSession, status: Topic, info: Topic, weather: Topic, output: str
) -> None:
    """Export all raw messages, tagged with their source feed, to one CSV folder."""
    export_raw_feeds(spark, Topics(status, info, weather), output)


def export_stations(spark: SparkSession, archive: str, output: str) -> None:
    """Export the station records to CSV and load them into the station_records table."""
    export_station_table(_archive(spark, INFO, archive), output)


def validate(
    spark: SparkSession, status: Topic, info: Topic, weather: Topic, output: str
) -> None:
    """Write valid messages to typed tables and quarantine the invalid ones."""
    quarantined = validate_topics(spark, Topics(status, info, weather), output)
    quarantined.groupBy("source", "reason").count().show()


def forecast(
    spark: SparkSession, status: Topic, info: Topic, weather: Topic, output: str
) -> None:
    """Train the daily model and save it with its predictions, feature importances and run metadata."""
    run_forecast(spark, Topics(status, info, weather), output).preview().show(
        truncate=False
    )


def trend(
    spark: SparkSession, status: Topic, info: Topic, weather: Topic, output: str
) -> None:
    """Write summary statistics of end-of-day utilization for each date as CSV."""
    daily_trend = fleet.daily_trend(
        *decode_topics(spark, Topics(status, info, weather), READING_FIELDS)
    )
    write_csv(daily_trend, f"{output}/daily_trend")


def score(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    model: str,
    output: str,
) -> None:
    """Forecast every station's next reading with a saved model."""
    forecasts = forecast_stations(spark, Topics(status, info, weather), model)
    forecasts.write.parquet(f"{output}/station_forecasts", mode="overwrite")


def tune(spark: SparkSession, data: str, output: str) -> None:
    """Cross-validate daily models on the archives and save the best one."""
    run_tuning(build_next_day_examples(*Dataset(spark, data).archives), output).show()


def train_next_hour(spark: SparkSession, data: str, output: str) -> None:
    """Train the next-hour model on the archives and save it with its test error metrics."""
    run_next_hour_forecast(next_hour_examples(*Dataset(spark, data).archives), output)


def score_next_hour(spark: SparkSession, data: str, model: str, output: str) -> None:
    """Forecast one hour ahead for every station with a saved next-hour model."""
    write_next_hour_forecasts(*Dataset(spark, data).archives, model, output)


def rebuild(spark: SparkSession, data: str, output: str) -> None:
    """Rebuild the daily facts, the compacted history and the station sketches."""
    status, info, weather = Dataset(spark, data).archives
    rebuilds.rebuild_station_days(status, info, weather, output)
    rebuilds.rebuild_compact_history(status, output)
    rebuilds.rebuild_station_sketches(status, output)


def load_history(
    spark: SparkSession,
    archive: str,
    status: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Append new status messages to the history table."""
    history = StatusHistory(spark, output)
    history.seed(_archive(spark, STATUS, archive))
    history.start_load(status.stream(spark), every).wait()


def merge_history(spark: SparkSession, output: str, target_mb: int = 128) -> None:
    """Compact the history table's small files and list the files that can now be deleted."""
    history = StatusHistory(spark, output)
    history.merge_files(target_mb * 2**20)
    write_csv(history.files.unlisted(), f"{output}/removable_files")


def expire_history(spark: SparkSession, output: str, keep_days: int = 7) -> None:
    """Roll up expired readings into daily summaries and list the files that can now be deleted."""
    history = StatusHistory(spark, output)
    history.expire(keep_days)
    write_csv(history.files.unlisted(), f"{output}/removable_files")


def merge_reports(
    spark: SparkSession,
    archive: str,
    status: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Upsert new status messages into the report table, keeping one row per report."""
    reports = upserts.ReportTable(spark, output)
    reports.seed(_archive(spark, STATUS, archive))
    reports.follow(status.stream(spark), every).wait()


def upsert_directory(
    spark: SparkSession,
    archive: str,
    info: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Upsert new information messages into the station directory."""
    directory = upserts.StationDirectory(spark, output)
    directory.seed(_archive(spark, INFO, archive))
    directory.follow(info.stream(spark), every).wait()


def refresh_daily(
    spark: SparkSession,
    archive: str,
    status: Topic,
    output: str,
    every: str | None = None,
) -> None:
    """Refresh the daily utilization summary for the dates affected by new status messages."""
    summary = upserts.DailyUtilization(spark, output)
    summary.seed(_archive(spark, STATUS, archive))
    summary.follow(status.stream(spark), every).wait()


def sql(
    spark: SparkSession,
    status: Topic,
    info: Topic,
    weather: Topic,
    statement: str,
    output: str | None = None,
    table: str = "sql_result",
) -> None:
    """Run SQL over the decoded topics; save the result, or preview it if no output is given."""
    if output:
        export_sql(spark, Topics(status, info, weather), statement, output, table)
    else:
        register_feed_views(spark, Topics(status, info, weather))
        spark.sql(statement).show(truncate=False)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query; write Parquet to <output>/<name>, or preview it if no output is given."""
    result = plans.catalog()[name](spark, data)
    if output:
        result.write.parquet(f"{output}/{name}", mode="overwrite")
    else:
        result.show(truncate=False)


def _archive(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    return spark.read.schema(feed.archive).parquet(path)


COMMANDS = (
    publish,
    usage,
    responses_to_usage,
    export,
    export_stations,
    validate,
    forecast,
    trend,
    score,
    tune,
    train_next_hour,
    score_next_hour,
    rebuild,
    load_history,
    merge_history,
    expire_history,
    merge_reports,
    upsert_directory,
    refresh_daily,
    sql,
    query,
)
