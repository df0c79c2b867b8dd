"""Alerts for when a station runs out of bikes and when it is refilled.

A per-key stateful function would send all of a hot station's messages through one task. Instead, a
station's state is two of its reports: the first and last of its current empty or non-empty
interval. Prepending them to the next micro-batch lets the date-partitioned batch logic resume
where it left off.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import decode_status
from kickstand.functions.measures import BIKES_COLUMN
from kickstand.operators.latest import earliest
from kickstand.operators.timeline import Timeline
from kickstand.sources.frames import cached
from kickstand.sources.scratch import temporarily
from kickstand.sources.table import Snapshot, Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

_STATE_SCHEMA = "station_id string, last_reported bigint, is_empty boolean"
_ALERT_SCHEMA = "msg_offset bigint, station_id string, last_reported bigint, alert string, empty_seconds bigint"
_MIN_OFFSET = -(2**63)


def start_empty_alerts(
    status: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append an "empty" or "refilled" alert whenever a station runs out of bikes or regains them.

    A message is ignored unless its report is newer than all previous reports from its station.
    """
    alerts = Table(status.sparkSession, f"{output}/alerts", _ALERT_SCHEMA)
    state = Snapshot(status.sparkSession, f"{output}/alert_state", _STATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state.before_batch(batch_id).withColumn(
            "msg_offset", F.lit(_MIN_OFFSET)
        )
        value_cols = ["msg_offset", "is_empty"]
        reports = earliest(
            batch.unionByName(previous_state),
            grains.REPORT_KEY,
            ["msg_offset"],
            value_cols,
        )
        reports = grains.with_status_date(reports).repartition(
            "station_id", "status_date"
        )
        with cached(reports), temporarily(
            _build_state_intervals(_drop_out_of_order_reports(reports))
        ) as intervals:
            alerts.append_batch(_build_alerts(intervals), batch_id)
            state.replace_in_batch(_get_current_interval_bounds(intervals), batch_id)

    readings = grains.usable(
        decode_status(status, [*grains.REPORT_KEY, BIKES_COLUMN])
    ).dropna(subset=BIKES_COLUMN)
    is_empty = (F.col(BIKES_COLUMN) == 0).alias("is_empty")
    messages = readings.select("msg_offset", *grains.REPORT_KEY, is_empty)
    return StreamJob(
        alerts,
        [
            start_foreach_batch(
                messages, process_batch, output, "alerts", every, [alerts]
            )
        ],
    )


def _drop_out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Keep only the reports that arrived before every newer report from the same station."""
    with_first_offset = grains.REPORT_TIMELINE.with_running(
        reports, "first_offset", "min", "msg_offset", backwards=True
    )
    return with_first_offset.filter(F.col("msg_offset") == F.col("first_offset"))


def _build_state_intervals(in_order_reports: DataFrame) -> DataFrame:
    reports = in_order_reports.withColumn(
        "report", F.struct("last_reported", "msg_offset")
    )
    return Timeline("station_id", "report", "status_date").runs(reports, ["is_empty"])


def _build_alerts(intervals: DataFrame) -> DataFrame:
    """Build an alert for each start or end of an empty interval that occurs in this batch."""

    def build_alert(alert_type: str, report: Column, empty_seconds: Column) -> Column:
        return report.withField("alert", F.lit(alert_type)).withField(
            "empty_seconds", empty_seconds
        )

    start, end = F.col("run_first"), F.col("run_next")
    alert_structs = F.array(
        build_alert("empty", start, F.lit(None).cast("bigint")),
        build_alert("refilled", end, end["last_reported"] - start["last_reported"]),
    )
    alerts = intervals.filter("is_empty").select("station_id", F.inline(alert_structs))
    return alerts.filter(F.col("msg_offset") > _MIN_OFFSET)


def _get_current_interval_bounds(intervals: DataFrame) -> DataFrame:
    bounds = F.array_distinct(
        F.array("run_first.last_reported", "run_last.last_reported")
    )
    current = intervals.filter(F.col("run_next").isNull())
    return current.select(
        "station_id", F.explode(bounds).alias("last_reported"), "is_empty"
    )
