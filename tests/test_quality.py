"""Test the feed data quality checks on synthetic cases small enough to verify by hand."""

from kickstand.analytics import quality
from tests import made_up
from tests.plain import frame


def test_detects_outage_when_gap_exceeds_feed_threshold(spark):
    arrivals = [(made_up.at(seconds),) for seconds in (5, 5, 15, 26, 29, 100)]
    feed_df = frame(spark, arrivals, "received_at timestamp")
    outages = quality.detect_outages(
        feed_df, feed_df, feed_df, silences=(10, 70, 71)
    ).collect()
    assert sorted((row.source, row.silent_seconds) for row in outages) == [
        ("station_information", 71),
        ("station_status", 11),
        ("station_status", 71),
    ]


def test_outage_stays_open_when_feed_never_recovers(spark):
    stalled_df = frame(
        spark, [(made_up.at(0),), (made_up.at(5),)], "received_at timestamp"
    )
    healthy_df = frame(
        spark, [(made_up.at(n),) for n in range(0, 101, 10)], "received_at timestamp"
    )
    (outage,) = quality.detect_outages(
        stalled_df, healthy_df, healthy_df, silences=(10, 10, 10)
    ).collect()
    assert (outage.source, outage.ended_at, outage.silent_seconds) == (
        "station_status",
        None,
        95,
    )


def test_unmatched_id_gets_suggestion_only_when_unambiguous(spark):
    info_df = frame(
        spark, [("007",), ("007",), ("abc",), ("x",), ("X",)], "station_id string"
    )
    status_rows = [
        (station, made_up.at(0)) for station in ("abc", " ABC ", "7", " x", "new", None)
    ]
    status_df = frame(spark, status_rows, "station_id string, received_at timestamp")
    unmatched_df = quality.find_unmatched_ids(status_df, info_df).select(
        "station_id", "likely_id"
    )
    assert dict(unmatched_df.collect()) == {
        " ABC ": "abc",
        "7": "007",
        " x": None,
        "new": None,
    }


def test_distinguishes_duplicate_rows_resends_and_corrections(spark):
    messages = [(1, 10, 5), (1, 10, 5), (2, 20, 5), (3, 20, 5), (4, 30, 5), (5, 30, 2)]
    status_df = frame(
        spark,
        [(*row, None, "a") for row in messages],
        "msg_offset bigint, last_reported bigint, num_bikes_available int, "
        "num_docks_available int, station_id string",
    )
    (summary,) = quality.count_corrections(status_df).collect()
    assert (
        summary.reports,
        summary.resent,
        summary.corrected,
        summary.max_bike_change,
    ) == (3, 2, 1, 3)
