"""Sessionize each station's reports, allowing for arbitrarily late data.

A late row can merge two old sessions, so a streaming session window could never evict its state.
Instead, only each station's latest session is carried between batches. Earlier sessions, and any
late additions to them, are appended as partial sessions and merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock
from kickstand.sources.frames import cached, extend_schema
from kickstand.sources.table import BATCH_ID_COLUMN, Snapshot, Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

GAP_SECONDS = 2 * clock.SECONDS_PER_HOUR

_PARTIAL_SESSION_SCHEMA = (
    "station_id string, started bigint, ended bigint, readings bigint"
)


def start_sessions(
    readings: DataFrame,
    output: str,
    every: str | None = None,
    gap_seconds: int = GAP_SECONDS,
) -> StreamJob:
    """Maintain `ReportingSessions` from a stream of decoded status rows."""
    sessions = ReportingSessions(readings.sparkSession, output, gap_seconds)
    report_times = grains.usable(readings).select(*grains.REPORT_KEY)
    query = start_foreach_batch(
        report_times, sessions.add, output, "sessions", every, [sessions.earlier]
    )
    return StreamJob(sessions, [query])


class ReportingSessions:
    """Persisted station sessions. An inactivity gap longer than `gap_seconds` ends a session."""

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = GAP_SECONDS
    ):
        self._gap_seconds = gap_seconds
        self.earlier = Table(
            spark, f"{output}/earlier_sessions", _PARTIAL_SESSION_SCHEMA
        )
        self._last = Snapshot(
            spark,
            f"{output}/last_sessions",
            extend_schema(_PARTIAL_SESSION_SCHEMA, f"{BATCH_ID_COLUMN} bigint"),
        )

    def add(self, report_times: DataFrame, batch_id: int) -> None:
        """Sessionize a batch, pre-aggregating rows into gap-sized buckets before the shuffle."""
        time_bucket = clock.floor_to_interval("last_reported", self._gap_seconds).alias(
            "span"
        )
        partial_sessions = report_times.groupBy("station_id", time_bucket).agg(
            F.min("last_reported").alias("started"),
            F.max("last_reported").alias("ended"),
            F.count("*").alias("readings"),
        )
        previous_state = self._last.before_batch(batch_id).drop(BATCH_ID_COLUMN)
        merged_df = self._joined(
            partial_sessions.drop("span").unionByName(previous_state)
        )
        is_last = F.col("started") == F.max("started").over(
            Window.partitionBy("station_id")
        )
        extra_columns = {
            "is_last": is_last,
            BATCH_ID_COLUMN: F.lit(batch_id).cast("bigint"),
        }
        with cached(merged_df.withColumns(extra_columns)) as sessions:
            # Without rebalancing, every batch would write one file per shuffle partition.
            earlier_df = sessions.filter(~F.col("is_last"))
            latest_df = sessions.filter("is_last")
            self.earlier.append_batch(earlier_df.hint("rebalance"), batch_id)
            self._last.replace_in_batch(latest_df.hint("rebalance"), batch_id)

    def read(self) -> DataFrame:
        """Return one row per session, as of the last fully written batch."""
        latest_df = self._last.read()
        (last_batch_id,) = latest_df.agg(F.max(BATCH_ID_COLUMN)).first()
        earlier_df = self.earlier.read_batches().filter(
            F.col(BATCH_ID_COLUMN) <= last_batch_id
        )
        return self._joined(earlier_df.unionByName(latest_df)).select(
            "station_id",
            F.timestamp_seconds("started").alias("started_at"),
            F.timestamp_seconds("ended").alias("ended_at"),
            "readings",
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        gap_duration = F.make_interval(
            secs=F.col("ended") - F.col("started") + self._gap_seconds
        )
        session_window = F.session_window(F.timestamp_seconds("started"), gap_duration)
        sessions = partial_sessions.groupBy("station_id", session_window).agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("readings").alias("readings"),
        )
        return sessions.drop("session_window")
