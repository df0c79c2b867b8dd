"""Helpers for starting and stopping streaming queries.

Every streaming job takes `output` and `every`. Its tables and checkpoint are stored under `output`,
so restarting with the same directory resumes it. With a trigger interval in `every`, such as
"30 seconds", it runs until stopped; otherwise it processes the available data and terminates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kickstand.operators.latest import get_latest_records
from kickstand.sources.scratch import freed_afterwards
from kickstand.sources.table import Snapshot, Table
from kickstand.streaming.merging import BatchCompactor

_POLL_INTERVAL_SECONDS = 5


class JobOutput(Protocol):
    """The readable output of a streaming job."""

    def read(self) -> DataFrame:
        """Return the rows written so far."""


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries and the table they maintain."""

    table: JobOutput
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for the job to terminate and return its table."""
        await_queries(self.queries)
        return self.table.read()

    def catch_up(self) -> None:
        """Block until the running job has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job; an interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint in <output>/checkpoints/<name>."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoints/{name}").start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    every: str | None,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Call `process_batch` with each batch and its ID; the last batch may be retried on restart.

    The batches it appends to `tables_to_compact` are compacted periodically.
    """
    compactors = [BatchCompactor(table) for table in tables_to_compact]

    def compact_and_process(batch_df: DataFrame, batch_id: int) -> None:
        for compactor in compactors:
            compactor.before_batch(batch_id)
        with freed_afterwards(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(compact_and_process), output, name, every
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def start_append_stream(
    stream_df: DataFrame,
    output: str,
    name: str,
    every: str | None,
    partition_by: str | None = None,
) -> StreamJob:
    """Append a stream, exactly once, to the table <output>/<name>."""
    table = Table(
        stream_df.sparkSession, f"{output}/{name}", stream_df.schema, partition_by
    )
    return StreamJob(table, [start(table.sink(stream_df), output, name, every)])


def start_upsert_stream(
    aggregated_df: DataFrame, key: str, output: str, name: str, every: str | None
) -> StreamJob:
    """Upsert a streaming aggregation's updated rows into the snapshot <output>/<name>."""
    table = Snapshot(
        aggregated_df.sparkSession, f"{output}/{name}", aggregated_df.schema
    )
    value_columns = [column for column in aggregated_df.columns if column != key]

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        existing_df = table.before_batch(batch_id).withColumn("_is_new", F.lit(False))
        combined_df = existing_df.unionByName(
            updates_df.withColumn("_is_new", F.lit(True))
        )
        table.replace_in_batch(
            get_latest_records(combined_df, [key], ["_is_new"], value_columns), batch_id
        )

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(table, [start(writer, output, name, every)])
