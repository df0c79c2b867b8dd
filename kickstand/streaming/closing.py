"""Hourly totals, emitted once when the latest arrival time passes the hour's deadline.

A watermark is unsuitable here. It would track event time, and some station clocks run ahead; it
drops late rows instead of exposing them; and it finalizes an hour only in the next micro-batch,
which a restarted stream does not run until more messages arrive. Instead, the batch that passes a
deadline emits the hour, and only open hours are carried forward.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds.decode import READING_FIELDS, decode_status
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, availability_totals
from kickstand.sources.frames import cached
from kickstand.sources.schemas import MESSAGE_SCHEMA
from kickstand.sources.table import Snapshot, Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

_CLOSED_HOUR_SCHEMA = (
    "hour_start timestamp, readings bigint, total_bikes_available bigint, "
    "total_docks_available bigint"
)


def late_messages_table(spark: SparkSession, output: str) -> Table:
    """Return the table where `start_closed_hours` writes late messages."""
    return Table(spark, f"{output}/late_status", MESSAGE_SCHEMA)


def start_closed_hours(
    status: DataFrame, output: str, every: str | None = None, grace_seconds: int = 600
) -> StreamJob:
    """Emit each hour's totals `grace_seconds` after the hour ends.

    Messages that arrive after that deadline, or are read after their hour was emitted, are routed
    to the late messages table.
    """
    spark = status.sparkSession
    closed_table = Table(spark, f"{output}/closed_hours", _CLOSED_HOUR_SCHEMA)
    late_table = late_messages_table(spark, output)
    state = Snapshot(
        spark, f"{output}/recent_hours", f"{_CLOSED_HOUR_SCHEMA}, last_arrival bigint"
    )
    deadline = F.unix_seconds("hour_start") + clock.SECONDS_PER_HOUR + grace_seconds

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state.before_batch(batch_id)
        previous_max_arrival = _max_arrival_time(previous_state)
        is_late = deadline <= F.greatest(
            F.unix_seconds("received_at"), previous_max_arrival
        )
        open_hours = previous_state.filter(
            deadline.isNull() | (deadline > previous_max_arrival)
        )
        with cached(
            batch.withColumn("value", F.when(is_late, F.col("value")))
        ) as messages:
            late_table.append_batch(messages.filter(is_late), batch_id)
            windowed = messages.withColumn(
                "hour_start", F.when(~is_late, F.col("hour_start"))
            )
            state.replace_in_batch(
                _update_hourly_totals(open_hours, windowed), batch_id
            )
        totals = state.read()
        closed_table.append_batch(
            totals.filter(deadline <= _max_arrival_time(totals)), batch_id
        )

    hour = F.when(F.col("station_id").isNotNull(), clock.hour_start("last_reported"))
    decoded = decode_status(status, READING_FIELDS)
    readings = decoded.select(
        *MESSAGE_SCHEMA.names, hour.alias("hour_start"), BIKES_COLUMN, DOCKS_COLUMN
    )
    query = start_foreach_batch(
        readings,
        process_batch,
        output,
        "closed_hours",
        every,
        [closed_table, late_table],
    )
    return StreamJob(closed_table, [query])


def _update_hourly_totals(totals: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge messages into the hourly totals.

    Messages with a null hour share one row, because they still advance the latest arrival time.
    """
    batch_totals = messages.groupBy("hour_start").agg(
        F.count("*").alias("readings"),
        *availability_totals(),
        F.unix_seconds(F.max("received_at")).alias("last_arrival"),
    )
    sum_cols = ("readings", "total_bikes_available", "total_docks_available")
    by_hour = batch_totals.unionByName(totals).groupBy("hour_start")
    return by_hour.agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("last_arrival").alias("last_arrival"),
    )


def _max_arrival_time(totals: DataFrame) -> Column:
    """Return the latest arrival time so far, in epoch seconds."""
    return F.lit(totals.agg(F.max("last_arrival")).first()[0] or 0)
