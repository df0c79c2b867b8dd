"""Test that every query with reference SQL returns exactly the same result as that SQL."""

import pytest

from kickstand.operators.lookup import BROADCAST_LIMIT_CONF
from kickstand.plans import catalog, get_reference_sql
from tests.plain import assert_tables_equal, run_reference_query

QUERY_NAMES = [name for name in catalog() if get_reference_sql(name)]


@pytest.fixture(scope="module")
def on_feed_data(request, side_by_side, tiny_data):
    with side_by_side.results(request, tiny_data) as results:
        yield results


@pytest.fixture(scope="module")
def on_awkward_data(request, side_by_side, awkward_data):
    no_broadcast_conf = {
        BROADCAST_LIMIT_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with side_by_side.results(request, awkward_data, no_broadcast_conf) as results:
        yield results


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_feed_data(on_feed_data, tiny_data, name):
    assert_tables_equal(
        on_feed_data[name].result(), run_reference_query(name, tiny_data)
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_edge_cases_without_broadcasts(
    on_awkward_data, awkward_data, name
):
    expected = run_reference_query(name, awkward_data)
    assert expected.num_rows > 0
    assert_tables_equal(on_awkward_data[name].result(), expected)
