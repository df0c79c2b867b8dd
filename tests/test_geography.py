"""Compare neighbor search and neighborhoods with all-pairs SQL on synthetic edge cases."""

import random

import pytest
from pyspark.sql import functions as F

from kickstand.analytics import geography
from kickstand.functions import geo
from kickstand.operators import proximity
from tests import made_up
from tests.plain import assert_tables_equal, run_reference_query, frame


def generate_random_coordinates(rng, count, lat, lon, degrees):
    return [
        (lat + rng.uniform(0, degrees), lon + rng.uniform(0, degrees))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def hard_map(tmp_path_factory):
    rng = random.Random(5)
    positions = [
        *generate_random_coordinates(rng, 250, 44.0, -33.0, 0.08),
        *generate_random_coordinates(rng, 400, 44.02, -32.98, 0.001),
        *[(44.05, -32.95)] * 200,
        *generate_random_coordinates(rng, 30, 89.99, -100.0, 0.009),
        # A 360 km line of stations across the antimeridian, with one station missing.
        *(
            (0.3, (178.4 + 0.004 * step + 180) % 360 - 180)
            for step in range(800)
            if step != 700
        ),
    ]
    rng.shuffle(positions)
    rows = [
        {
            "msg_offset": index,
            "station_id": str(index),
            "lat": lat,
            "lon": lon,
            "capacity": rng.choice([None, 10]),
            "last_reported": 1,
            "is_renting": 1,
            "num_bikes_available": rng.randrange(3),
        }
        for index, (lat, lon) in enumerate(positions)
    ]
    tables = {"info_archive": rows, "status_archive": rows}
    return made_up.write_dataset(tmp_path_factory.mktemp("map"), tables)


@pytest.fixture(scope="module")
def on_hard_map(request, side_by_side, hard_map):
    with side_by_side.results(request, hard_map) as results:
        yield results


@pytest.mark.parametrize(
    "name", ["nearest_stations_with_bikes", "station_neighborhoods"]
)
def test_matches_all_pairs_reference(on_hard_map, hard_map, name):
    assert_tables_equal(on_hard_map[name].result(), run_reference_query(name, hard_map))


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    positions = generate_random_coordinates(random.Random(6), 3_000, 44.0, -33.0, 0.002)
    rows = [(index, *position) for index, position in enumerate(positions)]
    points_df = frame(spark, rows, "id int, lat double, lon double").select(
        "id", geo.point()
    )
    origins_df = points_df.toDF("seeker", "from_point")
    targets_df = points_df.toDF("target", "to_point")
    pairs_df = proximity.find_candidate_pairs(
        proximity.Grid(1_000), origins_df, targets_df, 4
    )
    stats_df = (
        pairs_df.groupBy("from_point")
        .count()
        .agg(F.count("*"), F.min("count"), F.max("count"))
    )
    origin_count, min_candidates, max_candidates = stats_df.first()
    assert origin_count == len(positions)
    assert 4 <= min_candidates and max_candidates < len(positions) / 4


def test_rejects_walking_distance_below_grid_minimum():
    with pytest.raises(ValueError, match="11 m"):
        geography.find_walkable_neighborhoods(None, walk_m=10)
