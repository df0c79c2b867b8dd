"""Tests for batch job outputs and idempotency."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kickstand.analytics import usage
from kickstand.cli import main
from kickstand.feeds.decode import decode_topics
from kickstand.jobs.upserts import DailyUtilization, ReportTable, StationDirectory
from kickstand.jobs.usage import register_feed_views
from kickstand.plans.feeds import csv_table_replace
from kickstand.sources import scratch
from kickstand.sources.dataset import Dataset
from kickstand.sources.handover import read_csv, replace_named_table
from tests import made_up
from tests.plain import assert_tables_equal, read_csv_rows, run_reference_query


def build_topic_options(data_dir):
    return [
        f"--{feed}={data_dir}/{feed}_topic.parquet"
        for feed in ("status", "info", "weather")
    ]


def test_usage_job_overwrites_tables_and_csv_exports(
    spark, tiny_data, awkward_data, tmp_path
):
    for data_dir in (tiny_data, awkward_data):
        main(["usage", *build_topic_options(data_dir), f"--output={tmp_path}"], spark)
    for name, query in (
        ("joined_data", "usage_joined_data"),
        ("system_utilization", "usage_system_utilization"),
        ("hourly_usage_summary", "usage_report_job"),
    ):
        actual_df = spark.table(name)
        expected = run_reference_query(query, awkward_data)
        assert_tables_equal(actual_df, expected)
        assert_tables_equal(
            read_csv(spark, f"{tmp_path}/csv/{name}", actual_df.schema), expected
        )
    hourly_rows = read_csv_rows(tmp_path / "csv" / "hourly_usage_summary")
    sort_keys = [(row["status_date"], int(row["status_hour"])) for row in hourly_rows]
    assert sort_keys == sorted(sort_keys)
    assert len(list((tmp_path / "csv" / "hourly_usage_summary").glob("*.csv"))) == 1


def test_usage_job_writes_tables_via_jdbc(spark, one_day, tmp_path, monkeypatch):
    calls = {}

    def record_jdbc_call(writer, url, table, **options):
        calls[table] = (url, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_jdbc_call)
    jdbc_options = ["--jdbc-url=jdbc:made-up", "--jdbc-connections=1"]
    main(
        ["usage", *build_topic_options(one_day), f"--output={tmp_path}", *jdbc_options],
        spark,
    )
    expected = (
        "jdbc:made-up",
        {"mode": "overwrite", "properties": {"numPartitions": "1"}},
    )
    tables = ("joined_data", "system_utilization", "hourly_usage_summary")
    assert calls == dict.fromkeys(tables, expected)


def test_joined_data_matches_join_then_deduplicate(spark, awkward_data):
    status_df, info_df, weather_df = register_feed_views(
        spark, Dataset(spark, awkward_data).topics
    )
    naive_join_df = spark.sql("""
        SELECT station_id, name, lat, lon, capacity, num_bikes_available, num_docks_available,
               last_updated, temperature, wind_speed, cloudiness
        FROM station_status JOIN station_info USING (station_id)
        JOIN weather_data ON status_date = weather_date
        """)
    actual_df = usage.joined_data(status_df, info_df, weather_df).drop(
        "utilization_rate"
    )
    assert_tables_equal(
        actual_df, naive_join_df.distinct().toDF(*actual_df.columns).toArrow()
    )


def test_duplicate_weather_polls_double_only_totals(spark, awkward_data):
    status_df, _, weather_df = decode_topics(spark, Dataset(spark, awkward_data).topics)
    doubled = {
        name: F.col(name) * 2
        for name in ("total_bikes_available", "total_docks_available")
    }
    expected_df = usage.hourly_usage_summary(status_df, weather_df).withColumns(doubled)
    assert_tables_equal(
        usage.hourly_usage_summary(status_df, weather_df.union(weather_df)),
        expected_df.toArrow(),
    )


def test_export_writes_standard_csv_and_overwrites_on_rerun(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        main(
            ["export", *build_topic_options(awkward_data), f"--output={tmp_path}"],
            spark,
        )
    expected = run_reference_query("raw_feed_export", awkward_data).to_pylist()
    assert sorted(
        tuple(row.items()) for row in read_csv_rows(tmp_path / "raw_messages")
    ) == sorted(
        (("message", row["message"] or ""), ("source", row["source"]))
        for row in expected
    )


def test_validation_accepts_or_quarantines_each_message(spark, awkward_data, tmp_path):
    main(
        ["validate", *build_topic_options(awkward_data), f"--output={tmp_path}"], spark
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    sources = ("station_status", "station_information", "weather_data")
    for source, topic in zip(sources, Dataset(spark, awkward_data).topics):
        payloads_by_offset = dict(
            topic.read(spark).select("msg_offset", "value").collect()
        )
        for row in quarantine_df.filter(F.col("source") == source).collect():
            assert row.value == payloads_by_offset.pop(row.msg_offset)
        accepted_df = spark.read.parquet(f"{tmp_path}/accepted/{source}")
        assert sorted(row.msg_offset for row in accepted_df.collect()) == sorted(
            payloads_by_offset
        )


@pytest.mark.parametrize(
    "kind, feed, name",
    [
        (ReportTable, 0, "merge_status_reports"),
        (StationDirectory, 1, "upsert_station_directory"),
        (DailyUtilization, 0, "refresh_daily_utilization"),
    ],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, awkward_data, tmp_path, kind, feed, name
):
    dataset = Dataset(spark, awkward_data)
    messages_df = decode_topics(spark, dataset.topics)[feed]
    is_high_offset = (
        F.col("msg_offset") > messages_df.agg(F.avg("msg_offset")).first()[0]
    )
    for batch_df in (
        messages_df.filter(is_high_offset),
        messages_df,
        messages_df.filter(~is_high_offset),
    ):
        target_table = kind(spark, str(tmp_path))
        target_table.seed(dataset.archives[feed])
        target_table.apply(batch_df)
    assert_tables_equal(target_table.read(), run_reference_query(name, awkward_data))


def test_refresh_rewrites_only_affected_date_partitions(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    summary = DailyUtilization(spark, str(tmp_path))
    summary.seed(dataset.status_archive)
    files_before = set(summary.read().inputFiles())
    summary.apply(
        decode_topics(spark, dataset.topics)[0].filter(
            "status_date = DATE '2023-11-02'"
        )
    )
    rewritten_files = files_before ^ set(summary.read().inputFiles())
    assert {Path(path).parent.name for path in rewritten_files} == {
        "status_date=2023-11-02"
    }


def test_cli_runs_named_query(spark, tiny_data, tmp_path):
    main(
        [
            "query",
            "--name=daily_weather",
            f"--data={tiny_data}",
            f"--output={tmp_path}",
        ],
        spark,
    )
    actual_df = spark.read.parquet(f"{tmp_path}/daily_weather")
    assert_tables_equal(actual_df, run_reference_query("daily_weather", tiny_data))


def test_cli_runs_sql_statement(spark, awkward_data, capsys):
    views = ("station_status", "station_info", "weather_data")
    count_sql = " + ".join(f"(SELECT count(*) FROM {view})" for view in views)
    main(
        [
            "sql",
            *build_topic_options(awkward_data),
            f"--statement=SELECT {count_sql} AS messages",
        ],
        spark,
    )
    assert "|1920 " in capsys.readouterr().out


def test_local_weather_timestamps_join_correctly_across_dst_transition(spark, tmp_path):
    # 2023-11-05 05:30 UTC is 01:30 in New York, which repeats an hour later as DST ends.
    start_ts = 1_699_162_200
    weather_times = [
        (start_ts + 60, "11-05T01:30"),
        (start_ts + 3_660, "11-05T01:30"),
        (start_ts, "03-12T02:30"),
    ]
    weather = [
        made_up.message(n, received_at, timestamp=f"2023-{local_time}", temperature=n)
        for n, (received_at, local_time) in enumerate(weather_times)
    ]
    status_times = enumerate([start_ts, start_ts + 3_600])
    status = [
        made_up.message(n, ts, station_id=n, last_reported=ts) for n, ts in status_times
    ]
    tables = {"status_topic": status, "weather_topic": weather}
    options = build_topic_options(made_up.write_dataset(tmp_path, tables))
    statement = """--statement=SELECT station_id, temperature, timestamp FROM weather_data
        LEFT JOIN station_status ON status_date = weather_date AND status_hour = weather_hour"""
    options[-1] += "?zone=America/New_York"
    main(["sql", *options, statement, f"--output={tmp_path}"], spark)
    assert spark.table("sql_result").orderBy("temperature").collect() == [
        ("0", 0, "2023-11-05T05:30"),
        ("1", 1, "2023-11-05T06:30"),
        (None, 2, None),
    ]


@pytest.mark.parametrize("command", ["usage", "validate"])
def test_job_cleans_up_scratch_tables(spark, one_day, tmp_path, monkeypatch, command):
    # Other applications may be writing to the session's checkpoint directory.
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "scratch"))
    main([command, *build_topic_options(one_day), f"--output={tmp_path}"], spark)
    assert os.listdir(tmp_path / "scratch") == []


def test_named_query_leaves_catalog_unchanged(spark, one_day, tmp_path):
    replace_named_table(spark.range(1), "station_records", str(tmp_path))
    schemas = spark.sql("SHOW SCHEMAS").collect()
    assert csv_table_replace(spark, one_day).count() > 1
    assert spark.table("station_records").collect() == [(0,)]
    assert spark.sql("SHOW SCHEMAS").collect() == schemas
