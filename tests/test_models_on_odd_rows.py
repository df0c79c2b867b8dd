"""Model tests on a synthetic city with known usage patterns and some invalid records."""

import math
import random
from collections import Counter

import pytest

from kickstand.forecasting.examples import DAILY_FEATURES, HOURLY_FEATURES
from tests import made_up
from tests.made_up import START_EPOCH_SECONDS, at, message
from tests.plain import run_reference_query

NUM_DAYS = 6
STATION_IDS = [str(number) for number in range(24)]


def rhythm(station):
    return int(station) % 4


def generate_status_records(rng):
    """Yield hourly status records. Usage patterns differ in capacity and daily stockout time."""
    for hour in range(24 * NUM_DAYS):
        timestamp = START_EPOCH_SECONDS + 3_600 * hour
        for station in STATION_IDS:
            daily_cycle = math.sin((hour + 6 * rhythm(station)) * math.pi / 12)
            bikes = max(0, round(6 + 10 * daily_cycle) + rng.randrange(2))
            record = {
                "station_id": station,
                "last_reported": timestamp,
                "num_bikes_available": bikes,
                "num_docks_available": 20 + rhythm(station) - bikes,
            }
            anomalies = [
                {"num_bikes_available": None},
                {"station_id": None},
                {"last_reported": None},
            ]
            anomalies.append({"num_bikes_available": 0, "num_docks_available": 0})
            yield timestamp, {
                **record,
                **(rng.choice(anomalies) if rng.random() < 0.05 else {}),
            }


def generate_info_records():
    for station in STATION_IDS * 20:
        capacity = None if station == "0" else 20 + rhythm(station)
        yield START_EPOCH_SECONDS, {
            "station_id": station,
            "name": f'"{station}",\n',
            "capacity": capacity,
        }


def generate_weather_records(rng):
    for hour in range(24 * NUM_DAYS):
        timestamp = START_EPOCH_SECONDS + 3_600 * hour
        conditions = {
            "temperature": rng.randrange(9),
            "cloudiness": None if hour < 24 else 50,
        }
        yield timestamp, {
            "timestamp": made_up.format_iso_minute(timestamp),
            "wind_speed": 3,
            **conditions,
        }


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    rng, tables = random.Random(9), {}
    feeds = {
        "status": generate_status_records(rng),
        "info": generate_info_records(),
        "weather": generate_weather_records(rng),
    }
    for feed, records in feeds.items():
        archive, topic = [], []
        for offset, (timestamp, record) in enumerate(records):
            archive.append(
                {"msg_offset": offset, "received_at": at(timestamp), **record}
            )
            topic.append(message(offset, timestamp, **record))
        tables[f"{feed}_archive"], tables[f"{feed}_topic"] = (
            archive + archive[::7],
            topic,
        )
    return made_up.write_dataset(tmp_path_factory.mktemp("town"), tables)


@pytest.fixture(scope="module")
def in_town(request, side_by_side, town):
    with side_by_side.results(request, town) as results:
        yield results


@pytest.fixture
def rows(in_town, name):
    return in_town[name].result().to_pandas()


@pytest.fixture(scope="module")
def hourly(town):
    return (
        run_reference_query("next_hour_examples", town)
        .to_pandas()
        .dropna(subset=HOURLY_FEATURES)
    )


@pytest.fixture(scope="module")
def held_out(hourly):
    dates = sorted(set(hourly.hour_start.dt.date))
    return hourly[hourly.hour_start.dt.date >= dates[-math.ceil(len(dates) / 5)]]


def query(name):
    return pytest.mark.parametrize("name", [name])


@query("station_profile_clusters")
def test_clusters_match_the_four_usage_patterns(rows):
    group_sizes = Counter(zip(rows.cluster, rows.station_id.map(rhythm)))
    assert sorted(group_sizes.values()) == [6] * 4 and rows.cluster.nunique() == 4


@query("empty_station_risk")
def test_risk_is_higher_for_stations_empty_next_hour(rows, held_out):
    assert (len(rows), rows.next_empty.sum()) == (
        len(held_out),
        held_out.next_empty.sum(),
    )
    assert (
        rows.risk[rows.next_empty].mean() > 0.6
        and rows.risk[~rows.next_empty].mean() < 0.2
    )


@query("next_hour_forecast")
def test_next_hour_model_beats_persistence_baseline_on_holdout(rows, hourly):
    test_df = rows[rows.is_test]
    assert len(rows) == len(hourly) > len(test_df) > 0
    model_mse = ((test_df.prediction - test_df.next_utilization) ** 2).mean()
    assert (
        model_mse
        < ((test_df.current_utilization - test_df.next_utilization) ** 2).mean()
    )


@query("forecast_errors_by_segment")
def test_each_dimension_covers_all_holdout_rows(rows, held_out):
    assert rows.groupby("dimension").examples.sum().tolist() == [len(held_out)] * 3


@query("forecast_backtest")
def test_backtest_uses_expanding_training_window(rows, hourly):
    rows = rows.sort_values("test_date")
    cumulative_counts = (rows.train_count + rows.test_count).tolist()
    assert cumulative_counts == [*rows.train_count[1:], len(hourly)] and len(rows) == 3
    assert ((rows.mae <= rows.rmse) & (rows.rmse < rows.mean_rmse)).all()


@query("forecast_tuning")
def test_best_forest_beats_mean_baseline_in_cross_validation(rows):
    (best,) = rows[rows.is_best].itertuples()
    assert best.cv_rmse == rows.cv_rmse.min() < best.mean_rmse


@query("forecast_run_record")
def test_run_record_accounts_for_every_example(rows, town):
    (record,) = rows.itertuples()
    examples_df = run_reference_query("forecast_examples", town).to_pandas()
    complete_df = examples_df.dropna(subset=DAILY_FEATURES)
    assert record.training_data_count + record.testing_data_count == len(complete_df)
    assert record.skipped_count == len(examples_df) - record.example_count > 0
    assert 0.16 < record.testing_data_count / len(complete_df) < 0.24
    assert record.mae <= record.rmse < complete_df.utilization_rate.std()


@query("forecast_feature_importances")
def test_importance_is_highest_for_predictive_feature_and_zero_for_constants(rows):
    importances = rows.set_index("feature").importance
    assert importances.idxmax() == "Capacity" and importances.sum() == pytest.approx(1)
    assert importances["Wind Speed"] == importances["Cloudiness"] == 0


@query("forecast_preview")
def test_preview_returns_twenty_distinct_predictions(rows):
    assert (
        len(rows.astype(str).drop_duplicates())
        == len(rows)
        == rows.prediction.count()
        == 20
    )


@query("sample_readings")
def test_duplicates_do_not_increase_sampling_probability(rows, town):
    reports_df = run_reference_query("rolling_utilization", town).to_pandas()
    assert len(rows.merge(reports_df, validate="one_to_one")) == len(rows)
    assert abs(len(rows) - len(reports_df) / 10) <= 5 + 2 * math.sqrt(len(reports_df))


@query("stream_model_refresh")
def test_topic_replay_promotes_a_serving_model(rows):
    checks_df = rows.sort_values("batch_id")
    assert len(checks_df) == 3 and "promoted" in set(checks_df.action)
    assert checks_df.model_version.notna().is_monotonic_increasing
