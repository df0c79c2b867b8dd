"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kickstand.feeds.decode import decode_topics
from kickstand.forecasting.examples import DAILY_FEATURES, build_next_day_examples
from kickstand.jobs.forecast import model_path, train_next_day_model
from kickstand.jobs.history import StatusHistory
from kickstand.jobs.upserts import ReportTable
from kickstand.sources.dataset import Dataset
from kickstand.sources.schemas import STATUS
from kickstand.sources.table import Snapshot, Table
from kickstand.sources.topics import FolderTopic, stream_parquet
from kickstand.streaming import (
    alerts,
    closing,
    ingest,
    joins,
    refresh,
    scoring,
    sessions,
    totals,
)
from kickstand.streaming.replay import IMMEDIATE_TRIGGER, replay
from tests import made_up
from tests.feeder import TABLES, IncrementalTopicWriter
from tests.made_up import START_EPOCH_SECONDS, message
from tests.plain import assert_tables_equal, run_reference_query, frame


@pytest.fixture
def feeder(spark, tmp_path):
    return IncrementalTopicWriter(spark, tmp_path)


@pytest.fixture
def fixed(spark, awkward_data):
    return decode_topics(spark, Dataset(spark, awkward_data).topics)[1:]


def assert_matches_reference(actual_df, query_name, data_dir):
    expected = run_reference_query(query_name, data_dir)
    assert_tables_equal(actual_df.select(*expected.schema.names), expected)


@pytest.mark.parametrize(
    "name, start",
    [
        ("stream_drop_repeats", ingest.start_first_arrivals),
        ("stream_latest_status", totals.start_latest_status),
        ("stream_sliding_utilization", totals.start_sliding_utilization),
        ("stream_closed_hours", closing.start_closed_hours),
        ("stream_empty_alerts", alerts.start_empty_alerts),
    ],
)
def test_status_jobs_match_reference(feeder, awkward_data, name, start):
    assert_matches_reference(
        feeder.run_in_steps(lambda: start(feeder.stream(), feeder.output)),
        name,
        awkward_data,
    )


def test_ingest_routes_each_message_to_either_output_or_dead_letter_table(
    spark, feeder, awkward_data
):
    readings_df = feeder.run_in_steps(
        lambda: ingest.start_ingest(feeder.stream(), feeder.output)
    )
    assert_matches_reference(readings_df, "stream_ingest_status", awkward_data)
    valid_offsets = {row.msg_offset for row in readings_df.collect()}
    dead_letter_df = (
        ingest.dead_letter_table(spark, feeder.output)
        .read()
        .select("msg_offset", "value")
    )
    sent = [(row["msg_offset"], row["value"]) for row in TABLES["status_topic"]]
    assert sorted(map(tuple, dead_letter_df.collect())) == [
        pair for pair in sent if pair[0] not in valid_offsets
    ]


def test_raw_export_matches_reference(feeder, awkward_data):
    def start_job():
        streams = map(feeder.stream, ("status", "info", "weather"))
        return ingest.start_raw_export(*streams, feeder.output)

    assert_matches_reference(
        ingest.summarize_raw_archive(feeder.run_in_steps(start_job)),
        "stream_raw_export",
        awkward_data,
    )


def test_hourly_usage_matches_reference(feeder, fixed, awkward_data):
    """Weather data is only available after the final restart."""
    weather_per_run = iter([fixed[1].limit(0), fixed[1].limit(0), fixed[1]])

    def start_job():
        return totals.start_hourly_usage(
            feeder.stream(), next(weather_per_run), feeder.output
        )

    assert_matches_reference(
        feeder.run_in_steps(start_job), "stream_hourly_usage", awkward_data
    )


def test_enrichment_matches_reference(feeder, fixed, awkward_data):
    def start_job():
        return joins.start_enrichment(feeder.stream(), *fixed, feeder.output)

    assert_matches_reference(
        feeder.run_in_steps(start_job), "stream_enrich_status", awkward_data
    )


def test_weather_join_matches_reference(feeder, awkward_data):
    def start_job():
        return joins.start_weather_join(
            feeder.stream(), feeder.stream("weather"), feeder.output
        )

    assert_matches_reference(
        feeder.run_in_steps(start_job), "stream_status_weather_join", awkward_data
    )


def test_late_rows_merge_sessions(spark, feeder, awkward_data):
    def start_job():
        status_stream = stream_parquet(
            spark, feeder.live.path("status_archive"), STATUS.archive
        )
        return sessions.start_sessions(status_stream, feeder.output)

    assert_matches_reference(
        feeder.run_in_steps(start_job), "stream_reporting_sessions", awkward_data
    )


def test_incremental_history_load_is_idempotent(spark, feeder, awkward_data):
    history = StatusHistory(spark, feeder.output)

    def start_job():
        history.seed(Dataset(spark, awkward_data).status_archive)
        return history.start_load(feeder.stream())

    feeder.run_in_steps(start_job)
    feeder.add("status_topic", TABLES["status_topic"])
    start_job().wait()
    assert_matches_reference(
        history.inventory(), "archive_status_increment", awkward_data
    )


def test_streaming_upsert_rewrites_only_affected_partitions_and_only_on_compaction(
    spark, feeder
):
    reports = ReportTable(spark, feeder.output, fold_every=2)

    def upsert_and_list_files(offset, timestamp):
        feeder.add(
            "status_topic",
            [message(offset, timestamp, station_id="a", last_reported=timestamp)],
        )
        assert reports.follow(feeder.stream()).wait().count() == offset
        return set(reports.table.read().inputFiles())

    assert upsert_and_list_files(1, START_EPOCH_SECONDS) == set()
    compacted_files = upsert_and_list_files(2, START_EPOCH_SECONDS + 1)
    assert (
        compacted_files
        == upsert_and_list_files(3, START_EPOCH_SECONDS + 86_400)
        < upsert_and_list_files(4, START_EPOCH_SECONDS + 86_401)
    )


def test_reports_are_merged_across_compactions_and_restarts(
    spark, feeder, awkward_data
):
    reports = ReportTable(spark, feeder.output, fold_every=2)
    reports.seed(Dataset(spark, awkward_data).status_archive)
    merged_df = feeder.run_in_steps(lambda: reports.follow(feeder.stream()))
    assert_matches_reference(merged_df, "merge_status_reports", awkward_data)


def test_scoring_resumes_without_losing_or_duplicating_rows(
    spark, feeder, fixed, awkward_data
):
    train_next_day_model(
        build_next_day_examples(*Dataset(spark, awkward_data).archives), feeder.output
    )

    def start_job():
        model_dir = model_path(feeder.output)
        return scoring.start_scoring(feeder.stream(), *fixed, model_dir, feeder.output)

    predictions = feeder.run_in_steps(start_job).toArrow().to_pandas()
    valid_offsets = run_reference_query("stream_ingest_status", awkward_data)[
        "msg_offset"
    ].to_pylist()
    assert sorted(predictions.msg_offset) == sorted(valid_offsets)
    assert predictions.groupby(DAILY_FEATURES).prediction.nunique().max() == 1


def test_hourly_window_closes_when_arrival_time_reaches_deadline(spark, feeder):
    def process_and_get_counts(*messages):
        feeder.add("status_topic", list(messages))
        closed_hours_df = closing.start_closed_hours(
            feeder.stream(), feeder.output
        ).wait()
        return [row.readings for row in closed_hours_df.collect()]

    deadline = START_EPOCH_SECONDS + 4_200
    reading = {"station_id": "a", "last_reported": START_EPOCH_SECONDS}
    future_event = message(
        2, deadline - 0.001, station_id="b", last_reported=START_EPOCH_SECONDS + 86_400
    )
    assert (
        process_and_get_counts(message(1, deadline - 0.001, **reading), future_event)
        == []
    )
    assert process_and_get_counts(message(3, deadline, **reading)) == [1]
    late_df = closing.late_messages_table(spark, feeder.output).read()
    assert [row.msg_offset for row in late_df.collect()] == [3]


def test_hourly_window_is_emitted_by_closing_batch_and_never_updated(spark, feeder):
    reading = {"station_id": "a", "last_reported": START_EPOCH_SECONDS}
    feeder.add(
        "status_topic",
        [
            message(1, START_EPOCH_SECONDS, **reading),
            message(2, START_EPOCH_SECONDS + 4_200),
        ],
    )
    closing.start_closed_hours(feeder.stream(), feeder.output).wait()
    feeder.add("status_topic", [message(3, START_EPOCH_SECONDS + 1, **reading)])
    job = closing.start_closed_hours(feeder.stream(), feeder.output)
    job.wait()
    assert [
        (row.readings, row.batch_id) for row in job.table.read_batches().collect()
    ] == [(1, 0)]
    late_df = closing.late_messages_table(spark, feeder.output).read()
    assert [row.msg_offset for row in late_df.collect()] == [3]


def test_alerts_recover_from_failure_between_writes(feeder, monkeypatch):
    def run_alerts(*bikes_by_time):
        messages = [
            message(
                timestamp,
                timestamp,
                station_id="a",
                last_reported=timestamp,
                num_bikes_available=bikes,
            )
            for timestamp, bikes in bikes_by_time
        ]
        feeder.add("status_topic", messages)
        return alerts.start_empty_alerts(feeder.stream(), feeder.output).wait()

    def append_and_fail(table, df, batch_id, original_append=Table.append_batch):
        original_append(table, df, batch_id)
        raise InterruptedError

    run_alerts((10, 0), (20, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append_batch", append_and_fail)
        run_alerts((35, 4))
    alerts_df = run_alerts((40, 0)).select("last_reported", "alert", "empty_seconds")
    expected = [(10, "empty", None), (35, "refilled", 25), (40, "empty", None)]
    assert sorted(map(tuple, alerts_df.collect())) == expected


def test_sessions_do_not_double_count_after_partial_batch_write(
    spark, tmp_path, monkeypatch
):
    session_store = sessions.ReportingSessions(spark, str(tmp_path), gap_seconds=10)

    def add_batch_and_get_counts(batch_id, *timestamps):
        batch_df = frame(
            spark,
            [("a", ts) for ts in timestamps],
            "station_id string, last_reported bigint",
        )
        session_store.add(batch_df, batch_id)
        return sorted(row.readings for row in session_store.read().collect())

    assert add_batch_and_get_counts(0, 0, 10) == [2]
    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "replace_in_batch", lambda *_: None)
        assert add_batch_and_get_counts(1, 21) == [2]
    assert add_batch_and_get_counts(1, 21) == [1, 2]
    assert add_batch_and_get_counts(2, 15) == [4]


def test_replay_delivers_every_message_in_order(spark, awkward_data, tmp_path):
    messages_df = Dataset(spark, awkward_data).topics.status.read(spark)
    start_job = partial(
        ingest.start_first_arrivals, output=str(tmp_path), every=IMMEDIATE_TRIGGER
    )
    job = replay(messages_df, 3, start_job)
    assert_matches_reference(job.table.read(), "stream_drop_repeats", awkward_data)
    assert job.table.read_batches().select("batch_id").distinct().count() == 3


def town(feeder, num_days, station_ids):
    """Publish synthetic station and weather data and return a factory for noon status messages."""
    noon_timestamps = [
        START_EPOCH_SECONDS + 86_400 * day + 43_200 for day in range(num_days)
    ]
    info_messages = [
        message(
            int(station_id), START_EPOCH_SECONDS, station_id=station_id, capacity=100
        )
        for station_id in station_ids
    ]
    feeder.add("info_topic", info_messages)
    weather_defaults = {"wind_speed": 1, "cloudiness": 1}
    weather_messages = [
        message(
            day,
            noon,
            timestamp=made_up.format_iso_minute(noon),
            temperature=day,
            **weather_defaults,
        )
        for day, noon in enumerate(noon_timestamps)
    ]
    feeder.add("weather_topic", weather_messages)

    def make_noon_reading(day, station_id, bikes):
        counts = {"num_bikes_available": bikes, "num_docks_available": 100 - bikes}
        offset = 100 * day + int(station_id)
        noon = noon_timestamps[day]
        return message(
            offset, noon, station_id=station_id, last_reported=noon, **counts
        )

    return make_noon_reading


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_daily_readings_are_stored_evaluated_and_updated_regardless_of_batching(
    spark, feeder, batches
):
    make_noon_reading = town(feeder, 41, ["1"])
    full_station = {"num_bikes_available": 100, "num_docks_available": 0}
    first_evening = {"station_id": "1", "last_reported": START_EPOCH_SECONDS + 70_000}
    late_message = message(
        10_000, START_EPOCH_SECONDS + 40 * 86_400, **first_evening, **full_station
    )
    messages = [*(make_noon_reading(day, "1", 25) for day in range(41)), late_message]
    for batch in range(batches):
        feeder.add(
            "status_topic",
            messages[42 * batch // batches : 42 * (batch + 1) // batches],
        )
    _, info_df, weather_df = decode_topics(spark, feeder.live.topics)
    status_stream = FolderTopic(feeder.live.path("status_topic"), batch_size=1).stream(
        spark
    )
    evaluations = (
        refresh.start_refreshing_scoring(
            status_stream, info_df, weather_df, feeder.output
        )
        .wait()
        .collect()
    )

    daily_readings = (
        refresh.LatestDailyReadings(spark, feeder.output)
        .read()
        .orderBy("status_date")
        .collect()
    )
    assert [row.utilization_rate for row in daily_readings] == [1.0] + [0.25] * 40
    assert (len(evaluations), sum(row.outcomes for row in evaluations)) == (batches, 39)
    forecasts_df = spark.read.parquet(f"{feeder.output}/forecasts").where(
        "prediction IS NOT NULL"
    )
    sent_offsets = [msg["msg_offset"] for msg in messages]
    assert sorted(row.msg_offset for row in forecasts_df.collect()) == sent_offsets
    date_range = daily_readings[5].status_date, daily_readings[7].status_date
    assert (
        len(
            refresh.LatestDailyReadings(spark, feeder.output)
            .outcomes(*date_range)
            .inputFiles()
        )
        == 3
    )


def test_model_is_replaced_after_drift(spark, feeder):
    """Synthetic station utilization shifts from about 20% to about 80% after six days."""
    rng = random.Random(4)
    station_ids = [str(number) for number in range(40)]
    make_noon_reading = town(feeder, 18, station_ids)

    def make_reading(day, station_id):
        return make_noon_reading(
            day, station_id, (20 if day < 6 else 80) + rng.randrange(-3, 4)
        )

    for days in (range(1), range(1, 5), range(5, 7), range(7, 17), range(17, 18)):
        feeder.add(
            "status_topic",
            [
                make_reading(day, station_id)
                for day in days
                for station_id in station_ids
            ],
        )
        _, info_df, weather_df = decode_topics(spark, feeder.live.topics)
        policy = refresh.RefreshPolicy(tolerance=1.0)
        job = refresh.start_refreshing_scoring(
            feeder.stream(), info_df, weather_df, feeder.output, policy=policy
        )
        job.wait()
        if days.start == 7:
            feeder.forget_last_commit()

    evaluations = job.table.read_batches().orderBy("batch_id").collect()
    actions = [row.action for row in evaluations]
    assert actions == ["waiting", "promoted", "healthy", "promoted", "healthy"]
    assert evaluations[3].challenger_rmse < 0.1 < 0.5 < evaluations[3].champion_rmse
    forecasts_df = spark.read.parquet(f"{feeder.output}/forecasts")
    assert forecasts_df.count() == 18 * len(station_ids)
    mean_by_version = dict(
        forecasts_df.groupBy("model_version").avg("prediction").collect()
    )
    assert mean_by_version == {
        1: pytest.approx(0.2, abs=0.05),
        3: pytest.approx(0.8, abs=0.1),
    }
