"""Usage job: build the detail, system utilization and hourly tables from the three topics."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from kickstand.analytics import usage
from kickstand.feeds.decode import decode_topics
from kickstand.parallel import run_in_parallel
from kickstand.sources.handover import Database, copy_to_csv, replace_named_table
from kickstand.sources.schemas import MESSAGE_SCHEMA
from kickstand.sources.scratch import freed_afterwards, materialize
from kickstand.sources.topics import Topics

# View and table names that expose the decoded feeds and the results to SQL users.
VIEW_NAMES = ("station_status", "station_info", "weather_data")
JOINED_DATA = "joined_data"
SYSTEM_UTILIZATION = "system_utilization"
HOURLY_USAGE_SUMMARY = "hourly_usage_summary"

log = logging.getLogger(__name__)


def register_feed_views(spark: SparkSession, topics: Topics) -> list[DataFrame]:
    """Register the three decoded topics as the temp views listed in `VIEW_NAMES`."""
    return _create_temp_views(
        [
            feed.drop(*MESSAGE_SCHEMA.names, "fault")
            for feed in decode_topics(spark, topics)
        ]
    )


@contextmanager
def feed_snapshot(spark: SparkSession, topics: Topics) -> Iterator[list[DataFrame]]:
    """Materialize each decoded topic so that all queries in the block see the same messages.

    On exit, free the block's scratch tables and point the views back at the live topics.
    """
    live_feeds = register_feed_views(spark, topics)
    try:
        with freed_afterwards(spark):
            snapshot_tasks = (
                partial(materialize, *args) for args in zip(live_feeds, VIEW_NAMES)
            )
            yield _create_temp_views(run_in_parallel(spark, snapshot_tasks))
    finally:
        _create_temp_views(live_feeds)


def run_usage_report(
    spark: SparkSession,
    topics: Topics,
    output: str,
    database: Database | None = None,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite and return the three report tables, by default in the current catalog schema.

    Each table is also exported to <output>/csv (gzipped if large) and to `database`, if provided.
    """

    def write_table(name: str) -> DataFrame:
        table_df = replace_named_table(builders[name](), name, output, schema)
        copy_to_csv(sort_for_display(name, table_df), f"{output}/csv/{name}")
        if database:
            database.replace_table(table_df, name)
        log.info("Replaced the table %s and its copies.", name)
        return table_df

    with feed_snapshot(spark, topics) as (status, info, weather):
        builders = {
            JOINED_DATA: partial(usage.joined_data, status, info, weather),
            SYSTEM_UTILIZATION: partial(usage.system_utilization, status, weather),
            HOURLY_USAGE_SUMMARY: partial(usage.hourly_usage_summary, status, weather),
        }
        return dict(
            zip(
                builders,
                run_in_parallel(
                    spark, (partial(write_table, name) for name in builders)
                ),
            )
        )


def export_sql(
    spark: SparkSession,
    topics: Topics,
    statement: str,
    output: str,
    table_name: str = "sql_result",
    schema: str | None = None,
) -> DataFrame:
    """Query the feed views and overwrite a table and <output>/csv/<table_name> with the full result.

    Array, map and struct columns are serialized as JSON in the CSV.
    """

    def to_csv_column(field: StructField) -> Column:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        is_atomic = isinstance(field.dataType, AtomicType)
        return column if is_atomic else F.to_json(column).alias(field.name)

    register_feed_views(spark, topics)
    result_df = replace_named_table(spark.sql(statement), table_name, output, schema)
    copy_to_csv(
        result_df.select(*map(to_csv_column, result_df.schema)),
        f"{output}/csv/{table_name}",
    )
    return result_df


def sort_for_display(table_name: str, df: DataFrame) -> DataFrame:
    """Sort the hourly summary by date and hour; return other tables unchanged."""
    return (
        df.orderBy("status_date", "status_hour")
        if table_name == HOURLY_USAGE_SUMMARY
        else df
    )


def _create_temp_views(feeds: list[DataFrame]) -> list[DataFrame]:
    for feed, view_name in zip(feeds, VIEW_NAMES):
        feed.createOrReplaceTempView(view_name)
    return feeds
