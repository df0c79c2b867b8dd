"""Tests for truck visits, unmet demand and rebalancing on synthetic data with known results."""

import hashlib
import random
from collections import Counter

import pytest

from kickstand.analytics import operations
from tests.made_up import at
from tests.plain import frame

STATUS = (
    "msg_offset bigint, station_id string, last_reported bigint, num_bikes_available int, "
    "num_docks_available int, is_renting int, received_at timestamp"
)
INFO = "msg_offset bigint, station_id string, lat float, lon float, capacity int"
NOW = 100_000


def reports(spark, *rows):
    """Build a status DataFrame from (station, time, bikes, docks[, is_renting=1]) tuples."""
    return frame(
        spark,
        [(offset, *(*row, 1)[:5], at(NOW)) for offset, row in enumerate(rows)],
        STATUS,
    )


def make_single_zone_info_df(spark, station_ids):
    return frame(
        spark, [(0, station, 44.001, -33.001, 20) for station in station_ids], INFO
    )


def test_truck_visits_exclude_rider_activity_and_sensor_faults(spark):
    counts = [(2, 18), (4, 16), (16, 4), (999, 4), (16, 4), (6, 14)]
    status_df = reports(
        spark, *(("a", 600 * step, *pair) for step, pair in enumerate(counts))
    )
    visits = operations.detect_truck_visits(status_df).orderBy("noticed_at").collect()
    assert [row[3:] for row in visits] == [
        ("drop_off", 12, 4, 16),
        ("pick_up", 10, 16, 6),
    ]


def test_unmet_demand_extrapolates_pickup_rate_over_empty_period(spark):
    status_df = reports(spark, ("a", 0, 3, 7), ("a", 600, 0, 10), ("a", 1_800, 1, 9))
    assert operations.estimate_unmet_demand(status_df).first().asDict() == {
        "station_id": "a",
        "pickups": 3,
        "empty_seconds": 1_200,
        "missed_pickups": pytest.approx(6),
        "returns": 1,
        "full_seconds": 0,
        "missed_returns": 0,
        "out_of_service_seconds": 0,
    }


def test_missed_pickups_are_equal_whether_truck_or_rider_ends_empty_period(spark):
    initial_rows = [(0, 3, 17), (600, 0, 20)]
    refills = {"rider": (3_000, 1, 19), "truck": (3_000, 15, 5)}
    status_df = reports(
        spark,
        *(
            (station, *row)
            for station, refill in refills.items()
            for row in [*initial_rows, refill]
        ),
    )
    actual = sorted(
        row[:5] for row in operations.estimate_unmet_demand(status_df).collect()
    )
    assert actual == [("rider", 3, 2_400, 12, 1), ("truck", 3, 2_400, 12, 0)]


def test_out_of_service_station_is_neither_empty_nor_full(spark):
    states = [(5, 5), (4, 6), (0, 0), (-1, 10), (0, 10, 0), (4, 6)]
    status_df = reports(
        spark, *(("a", 600 * step, *state) for step, state in enumerate(states))
    )
    assert operations.estimate_unmet_demand(status_df).first() == (
        "a",
        1,
        0,
        0,
        0,
        0,
        0,
        1_800,
    )


def test_rebalancing_uses_only_current_valid_inventory(spark):
    status_df = reports(
        spark,
        ("full", NOW, 20, 0),
        ("empty", NOW - 60, 0, 20),
        ("empty", NOW + 1, 20, 0),
        ("old", NOW - 86_400, 0, 20),
        ("faulty", NOW, 999, 5),
        ("closed", NOW, 0, 20, 0),
        ("unlisted", NOW, 0, 20),
    )
    info_df = make_single_zone_info_df(
        spark, ["full", "empty", "old", "faulty", "closed"]
    )
    moves = operations.plan_rebalancing_moves(status_df, info_df).collect()
    assert [row[2:] for row in moves] == [("full", "empty", 10)]
    assert dict(
        operations.get_station_inventory(status_df, info_df)
        .select("station_id", "doubt")
        .collect()
    ) == {
        "full": None,
        "empty": None,
        "old": "stale",
        "faulty": "over_capacity",
        "closed": "out_of_service",
        "unlisted": "unknown_capacity",
    }


def test_large_zone_rebalancing_matches_per_bike_assignment(spark, monkeypatch):
    monkeypatch.setattr(operations, "_BIKES_PER_SLICE", 7)
    rng = random.Random(8)
    bike_counts = {str(i): rng.randrange(21) for i in range(2_000)}
    status_df = reports(
        spark,
        *((station, NOW, count, 20 - count) for station, count in bike_counts.items()),
    )
    info_df = make_single_zone_info_df(spark, bike_counts)

    def get_priority_key(station):
        return (
            -abs(bike_counts[station] - 10),
            hashlib.md5(station.encode()).hexdigest(),
        )

    ranked_stations = sorted(bike_counts, key=get_priority_key)
    surplus = [
        station for station in ranked_stations for _ in range(bike_counts[station] - 10)
    ]
    deficit = [
        station for station in ranked_stations for _ in range(10 - bike_counts[station])
    ]
    moves = operations.plan_rebalancing_moves(status_df, info_df).collect()
    actual = {(row.from_station, row.to_station): row.bikes for row in moves}
    assert actual == Counter(zip(surplus, deficit))
    assert len(actual) == len(moves) < len(bike_counts)
