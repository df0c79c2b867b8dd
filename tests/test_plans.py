"""Test physical plan properties that only matter at scale and don't show up on small test data."""

import re

import pytest

from kickstand.plans import audits, feeds, network, operations, stations, weather
from tests.settings import overridden


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with overridden(spark, settings):
            query(spark, tiny_data).explain()
        return capsys.readouterr().out

    return explain


def test_decoding_avoids_shuffles_and_python_udfs(plan_of):
    assert not re.search("Exchange|Python", plan_of(feeds.decode_station_status))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(network.bike_flow_estimates)
    assert (
        "IsNotNull(station_id)" in plan
        and "GreaterThanOrEqual(last_reported,0)" in plan
    )
    assert "num_docks_available" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        stations.latest_status_per_day,
        stations.rolling_utilization,
        stations.empty_full_episodes,
        stations.time_weighted_utilization,
        stations.hourly_station_grid,
        network.hourly_fleet_snapshot,
        network.usage_rollup,
        network.bike_flow_estimates,
        operations.unmet_demand,
    ],
)
def test_partial_aggregation_precedes_any_sort_or_shuffle(plan_of, query):
    nodes = re.findall("HashAggregate|Sort|Exchange|FileScan", plan_of(query))
    assert {node for node, child in zip(nodes, nodes[1:]) if child == "FileScan"} == {
        "HashAggregate"
    }


@pytest.mark.parametrize("query", [audits.feed_lag_hourly, audits.stale_stations])
def test_audits_derive_all_metrics_from_one_aggregation(plan_of, query):
    assert "status_archive" not in plan_of(query)


def test_salted_lookup_does_not_recompute_fact_table(plan_of, no_broadcast):
    assert "status_archive" not in plan_of(weather.status_weather_asof)


def test_weather_asof_join_is_planned_as_equi_join(plan_of):
    plan = plan_of(weather.status_weather_asof)
    assert "BroadcastHashJoin" in plan and not re.search(
        "NestedLoop|Cartesian|Sort", plan
    )


def test_lookup_over_broadcast_limit_uses_salted_sort_merge_join(plan_of, no_broadcast):
    assert re.search(
        r"SortMergeJoin \[bucket.*_salt", plan_of(weather.status_weather_asof)
    )


def test_busiest_stations_uses_partial_window_group_limit(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(network.busiest_stations_per_day)
    )
