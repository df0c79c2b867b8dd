"""Raw message topics, backed by Kafka or by a Parquet directory that emulates it.

Both are read as (msg_offset, received_at, value), in batch or streaming mode. A topic's `zone` is
the time zone of the local timestamps in its messages; only weather messages contain any.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kickstand.operators.numbering import numbered
from kickstand.session import get_shuffle_partitions
from kickstand.sources import files
from kickstand.sources.frames import extend_schema
from kickstand.sources.schemas import MESSAGE_SCHEMA

KAFKA_SCHEME = "kafka://"

# A Kafka msg_offset encodes both offset and partition. This many values are reserved for the latter.
KAFKA_PARTITION_SLOTS = 2**16

_ORIGIN_SCHEMA = "poll_id bigint, list_index int"

# Each published batch has an empty marker file named with this prefix and the next offset.
_NEXT_OFFSET_PREFIX = "_next-offset-"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory as files arrive, oldest first. Also accepts a single file."""
    if files.is_file(spark, path):
        # Spark streams only directories and globs, so convert the file path to a glob.
        parent_dir, separator, name = path.rpartition("/")
        escaped_name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)
        path = f"{parent_dir}{separator}{{{escaped_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each micro-batch reads at most `batch_size` files."""

    path: str
    batch_size: int | None = None
    zone: str = "UTC"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch."""
        return _require_offsets(self.read_published(spark))

    def read_published(self, spark: SparkSession) -> DataFrame:
        """Read all messages with their publisher-assigned poll_id and list_index."""
        reader = spark.read.schema(extend_schema(MESSAGE_SCHEMA, _ORIGIN_SCHEMA))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new messages."""
        return _require_offsets(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.batch_size)
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer that assigns the next offsets by (poll_id, list_index)."""
        files.make_dirs(messages.sparkSession, self.path)
        return messages.writeStream.foreachBatch(self._append)

    def _append(self, messages: DataFrame, batch_id: int) -> None:
        """Commit a batch with one rename, so readers never see a partial or duplicate batch."""
        spark = messages.sparkSession
        # Batch IDs restart at 0 with a new checkpoint, so each query ID gets its own directory.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        query_dir = f"{self.path}/{query_id}"
        if files.exists(spark, f"{query_dir}/{batch_id}"):
            return
        previous_glob = (
            f"{query_dir}/{batch_id - 1}" if batch_id else f"{self.path}/*/[0-9]*"
        )
        markers = files.glob_names(spark, f"{previous_glob}/{_NEXT_OFFSET_PREFIX}*")
        start_offset = max(
            (int(name.removeprefix(_NEXT_OFFSET_PREFIX)) for name in markers), default=0
        )
        staging_dir = f"{query_dir}/_draft-{uuid.uuid4().hex}"
        with numbered(
            messages, "msg_offset", ["poll_id", "list_index"], start_offset
        ) as (df, next_offset):
            df.write.parquet(staging_dir)
        files.set_flag(
            spark, f"{staging_dir}/{_NEXT_OFFSET_PREFIX}{next_offset}", False
        )
        files.rename(spark, staging_dir, f"{query_dir}/{batch_id}")


def _require_offsets(messages: DataFrame) -> DataFrame:
    """Raise when a null msg_offset is evaluated; jobs that ignore offsets still run."""
    null_error = F.raise_error(
        "A message has no msg_offset, so its place in the feed is unknown."
    )
    offset = F.coalesce("msg_offset", null_error)
    return messages.select(offset.alias("msg_offset"), "received_at", "value")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Each micro-batch reads at most `batch_size` messages.

    `options`, such as kafka.security.protocol, are passed through to the connector.
    """

    servers: str
    name: str
    batch_size: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    zone: str = "UTC"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return from_kafka(spark.read.load(format="kafka", **self._read_options(spark)))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new messages."""
        options = self._read_options(spark)
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for this topic. The connector guarantees only at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        return to_kafka(messages).writeStream.format("kafka").options(**options)

    def _read_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Parallelize reads even when the topic has a single partition.
            "minPartitions": str(get_shuffle_partitions(spark)),
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique offsets, ordered within each partition."""
    offset = F.col("offset") * KAFKA_PARTITION_SLOTS + F.col("partition")
    return records.select(
        offset.alias("msg_offset"), F.col("timestamp").alias("received_at"), "value"
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed to preserve order per station or location."""
    payload = F.col("value").cast("string")
    key = F.coalesce(
        F.get_json_object(payload, "$.station_id"),
        F.get_json_object(payload, "$.location_name"),
    )
    return messages.select(key.alias("key"), "value")


Topic = FolderTopic | KafkaTopic


class Topics(NamedTuple):
    """The topics of the three feeds."""

    status: Topic
    info: Topic
    weather: Topic


def open_topic(location: str) -> Topic:
    """Return a `KafkaTopic` for kafka://host:port[,host:port]/name, otherwise a `FolderTopic`.

    Both accept a ?batch_size=N&zone=Z query string. For Kafka it may also hold connector options.
    """
    location, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    batch_size = int(options.pop("batch_size", 0)) or None
    zone = options.pop("zone", "UTC")
    if not location.startswith(KAFKA_SCHEME):
        if options:
            raise ValueError(
                f"A folder takes only batch_size and zone, not {', '.join(options)}."
            )
        return FolderTopic(location, batch_size, zone)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {location!r}.")
    return KafkaTopic(servers, name, batch_size, options, zone)
