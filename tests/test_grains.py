"""Tests for selecting the latest row per station-day or station across the full offset range."""

import itertools

from kickstand.feeds import grains
from tests.plain import frame

OFFSETS = [-(2**63), -(2**46) - 1, -1, 0, 2**46 - 1, 2**46, 2**62 + 1, 2**63 - 1]
TIMES = [None, 0, 1, 86_399, 86_400]
STATUS = (
    "station_id string, last_reported bigint, msg_offset bigint, num_bikes_available int, "
    "num_docks_available int"
)

# One station for every pair of rows, each given as (timestamp, offset).
PAIRS = list(itertools.permutations(itertools.product(TIMES, OFFSETS), 2))


def status(spark):
    rows = [
        (str(station), *row, 1, 1) for station, pair in enumerate(PAIRS) for row in pair
    ]
    return frame(spark, rows, STATUS)


def test_station_days_selects_latest_row_by_timestamp_then_offset(spark):
    expected = {}
    for station, pair in enumerate(PAIRS):
        for timestamp, offset in sorted(row for row in pair if row[0] is not None):
            expected[station, timestamp // 86_400] = (str(station), timestamp, offset)
    station_days_df = grains.station_days(status(spark), "msg_offset")
    actual = station_days_df.select(
        "station_id", "last_reported", "msg_offset"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.values())


def test_latest_status_treats_null_timestamp_as_oldest(spark):
    def sort_key(row):
        return (-1 if row[0] is None else row[0], row[1])

    actual = grains.get_latest_status(status(spark), "msg_offset").collect()
    assert {int(row.station_id): row[1:] for row in actual} == {
        station: max(pair, key=sort_key) for station, pair in enumerate(PAIRS)
    }
