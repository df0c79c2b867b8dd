"""Jobs that publish HTTP responses from landing zones to topics.

Each publisher streams from a landing directory. Its checkpoint tracks the published files, so a
restart processes only the remaining ones. Files must not be modified after they land.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kickstand.feeds.responses import extract_station_messages, extract_weather_messages
from kickstand.jobs.usage import run_usage_report
from kickstand.sources.dataset import LandingZones
from kickstand.sources.schemas import FEEDS, WEATHER, Feed
from kickstand.sources.topics import FolderTopic, Topic, Topics, stream_parquet
from kickstand.streaming.runner import start, await_queries


def start_publisher(
    spark: SparkSession,
    feed: Feed,
    landing_path: str,
    topic: Topic,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes new responses, skipping failed and invalid ones."""
    responses = stream_parquet(spark, landing_path, feed.response)
    messages = (
        extract_weather_messages(responses)
        if feed is WEATHER
        else extract_station_messages(responses)
    )
    return start(topic.sink(messages), output, f"publish_{feed.source}", every)


def get_default_topic(output: str, feed: Feed) -> FolderTopic:
    """Return the directory-backed topic used when no topic is specified for a feed."""
    return FolderTopic(f"{output}/topics/{feed.source}")


def publish_and_report(
    spark: SparkSession,
    landing_zones: LandingZones,
    output: str,
    topics: Topics | None = None,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the landed responses for all three feeds, then run the usage job on the topics.

    As in `run_usage_report`, the CSV exports of large tables are gzipped.
    """
    topics = topics or Topics(*(get_default_topic(output, feed) for feed in FEEDS))
    await_queries(
        [
            start_publisher(spark, *route, output)
            for route in zip(FEEDS, landing_zones, topics)
        ]
    )
    return run_usage_report(spark, topics, output, schema=schema)
