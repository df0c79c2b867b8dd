"""Validation job that routes valid messages to typed tables and quarantines invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds.decode import (
    decode_topics,
    to_quarantine_records,
    union_with_source,
)
from kickstand.parallel import run_in_parallel
from kickstand.sources.schemas import FEEDS, Feed
from kickstand.sources.scratch import freed_afterwards, materialize
from kickstand.sources.table import Table
from kickstand.sources.topics import Topics


def get_accepted_table(spark: SparkSession, feed: Feed, output: str) -> Table:
    """Return the table that stores a feed's accepted messages."""
    return Table(spark, f"{output}/accepted/{feed.source}", feed.archive)


def validate_topics(spark: SparkSession, topics: Topics, output: str) -> DataFrame:
    """Overwrite the three accepted tables and the quarantine table; return the quarantined rows.

    Each topic is read and validated once, so every message is written to exactly one table.
    """
    is_invalid = F.col("fault").isNotNull()

    def validate_feed(feed: Feed, decoded: DataFrame) -> DataFrame:
        invalid_payload = F.when(is_invalid, F.col("value")).alias("value")
        validated = materialize(
            decoded.select(*feed.archive.names, "fault", invalid_payload), "checked"
        )
        get_accepted_table(spark, feed, output).replace(validated.filter(~is_invalid))
        return to_quarantine_records(validated.filter(is_invalid))

    decoded_feeds = zip(FEEDS, decode_topics(spark, topics))
    with freed_afterwards(spark):
        invalid_records = union_with_source(
            *run_in_parallel(
                spark, (partial(validate_feed, *args) for args in decoded_feeds)
            )
        )
        quarantine = Table(spark, f"{output}/quarantine", invalid_records.schema)
        quarantine.replace(invalid_records)
    return quarantine.read()
