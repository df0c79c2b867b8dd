"""Test that every query runs on empty input tables."""

import pytest

from kickstand.plans import catalog

EMPTY_INPUT_ROW_COUNTS = {
    "usage_system_utilization": 1,
    "persistence_forecast_error": 1,
    "forecast_run_record": 1,
    "forecast_feature_importances": 5,
    "forecast_tuning": 6,
    "forecast_input_drift": 5,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, side_by_side, no_data):
    with side_by_side.results(request, no_data) as results:
        yield results


@pytest.mark.parametrize("name", catalog())
def test_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
