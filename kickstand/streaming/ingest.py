"""Streaming ingestion of raw messages, decoded readings and deduplicated reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import (
    READING_FIELDS,
    REJECTED_SCHEMA,
    decode_status,
    to_quarantine_records,
    union_with_source,
)
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization
from kickstand.operators.latest import earliest
from kickstand.sources.frames import cached
from kickstand.sources.table import Table
from kickstand.streaming.firsts import DeduplicatedTable
from kickstand.streaming.runner import (
    StreamJob,
    start_append_stream,
    start_foreach_batch,
)


def start_raw_export(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Archive all three topics' raw messages, tagged by feed and partitioned by arrival date."""
    received_date = clock.utc_date(F.unix_seconds("received_at"))
    messages = union_with_source(status, info, weather).withColumn(
        "received_date", received_date
    )
    return start_append_stream(messages, output, "raw_archive", every, "received_date")


def summarize_raw_archive(raw_archive: DataFrame) -> DataFrame:
    """Return message counts, total bytes and the offset range per feed and date."""
    return raw_archive.groupBy("source", "received_date").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_messages"),
        F.sum(F.ifnull(F.octet_length("value"), F.lit(0))).alias("total_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def dead_letter_table(spark: SparkSession, output: str) -> Table:
    """Return the table where `start_ingest` writes raw payloads missing a station or timestamp."""
    return Table(spark, f"{output}/unusable_status", REJECTED_SCHEMA)


def start_ingest(status: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Decode status messages into a date-partitioned table and quarantine the invalid ones."""
    spark = status.sparkSession
    is_invalid = F.col("station_id").isNull() | F.col("last_reported").isNull()
    decoded = decode_status(status, READING_FIELDS).select(
        "msg_offset",
        "received_at",
        *grains.REPORT_KEY,
        "status_date",
        "status_hour",
        BIKES_COLUMN,
        DOCKS_COLUMN,
        utilization().alias("utilization_rate"),
        "fault",
        F.when(is_invalid, F.col("value")).alias("value"),
    )
    schema = decoded.drop("fault", "value").schema
    readings = Table(spark, f"{output}/readings", schema, "status_date")
    dead_letters = dead_letter_table(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            readings.append_batch(batch.filter(~is_invalid), batch_id)
            dead_letters.append_batch(
                to_quarantine_records(batch.filter(is_invalid)), batch_id
            )

    query = start_foreach_batch(
        decoded, process_batch, output, "readings", every, [readings, dead_letters]
    )
    return StreamJob(readings, [query])


def start_first_arrivals(
    status: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Store the first arrival of each report, dropping duplicates however late they arrive."""
    messages = grains.usable(decode_status(status, READING_FIELDS))
    value_cols = ["msg_offset", BIKES_COLUMN, DOCKS_COLUMN]
    messages = messages.select(*grains.REPORT_KEY, *value_cols)
    schema = grains.with_status_date(messages).schema
    first_arrivals = DeduplicatedTable(
        status.sparkSession, f"{output}/first_arrivals", schema, "last_reported"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reports = grains.with_status_date(
            earliest(batch, grains.REPORT_KEY, ["msg_offset"], value_cols)
        )
        with cached(reports), cached(
            first_arrivals.unseen(reports, batch_id)
        ) as new_reports:
            first_arrivals.append(new_reports, batch_id)

    query = start_foreach_batch(
        messages, process_batch, output, "first_arrivals", every, [first_arrivals.table]
    )
    return StreamJob(first_arrivals.table, [query])
