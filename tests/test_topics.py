"""Tests for topic URI parsing and Kafka connector usage. No real brokers are contacted."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from kickstand.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests import made_up
from tests.plain import frame

CONNECTOR_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def test_open_topic_parses_and_validates_uris():
    assert open_topic("/feeds/status") == FolderTopic("/feeds/status")
    assert open_topic("/feeds/status?batch_size=4") == FolderTopic("/feeds/status", 4)
    assert open_topic("kafka://a:1,b:2/status?batch_size=9") == KafkaTopic(
        "a:1,b:2", "status", 9
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")
    with pytest.raises(ValueError):
        open_topic("/feeds/status?batchsize=4")


def test_kafka_records_convert_to_messages_with_unique_ordered_offsets(spark):
    kafka_df = frame(
        spark,
        [
            (0, 5, made_up.at(1), b'{"station_id": "a"}'),
            (1, 5, made_up.at(2), b"x"),
            (0, 6, made_up.at(3), None),
        ],
        CONNECTOR_SCHEMA,
    )
    first, other_partition, second = (
        row.msg_offset for row in from_kafka(kafka_df).collect()
    )
    assert first < second and other_partition not in (first, second)
    assert [row.key for row in to_kafka(from_kafka(kafka_df)).collect()] == [
        "a",
        None,
        None,
    ]


def test_kafka_reads_from_earliest_offset_with_min_partitions(spark, monkeypatch):
    captured_options = []

    def fake_load(reader, **options):
        captured_options.append(options)
        return frame(spark, [], CONNECTOR_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = open_topic("kafka://a:1/status?batch_size=9&kafka.security.protocol=SSL")
    for messages_df in (topic.read(spark), topic.stream(spark)):
        assert messages_df.columns == ["msg_offset", "received_at", "value"]
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1",
        "kafka.security.protocol": "SSL",
        "subscribe": "status",
        "startingOffsets": "earliest",
        "minPartitions": "8",
    }
    assert captured_options == [expected, {**expected, "maxOffsetsPerTrigger": "9"}]
