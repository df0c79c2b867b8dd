"""Scalability tests on synthetic data: shuffles, tasks and files stay small as history grows."""

import gzip
import re
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from kickstand.forecasting import evaluation
from kickstand.jobs.export import export_raw_feeds
from kickstand.jobs.history import StatusHistory
from kickstand.jobs.publish import publish_and_report
from kickstand.jobs.usage import JOINED_DATA, run_usage_report
from kickstand.operators.spreading import (
    TASK_INPUT_BYTES_CONF,
    spread,
    repartition_for_aggregation,
)
from kickstand.plans import catalog
from kickstand.sources.dataset import Dataset
from kickstand.sources.handover import (
    CSV_FILE_BYTES_CONF,
    PLAIN_CSV_LIMIT_CONF,
    read_csv,
)
from kickstand.sources.scratch import own_schema
from tests import made_up
from tests.plain import assert_tables_equal, run_reference_query
from tests.settings import overridden

LARGE_DATA_CONF = {
    TASK_INPUT_BYTES_CONF: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plans_of(spark, awkward_data, capsys, monkeypatch):
    """Verify a query's rows and return the plans of its Parquet writes, then of its result."""
    plans = []

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)

    def parquet_spy(self, *args, write=DataFrameWriter.parquet, **options):
        capture_plan(self._df)
        write(self, *args, **options)

    def run_query(name):
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        with overridden(spark, LARGE_DATA_CONF):
            result_df = catalog()[name](spark, awkward_data)
            capture_plan(result_df)
            assert_tables_equal(
                result_df.toArrow(), run_reference_query(name, awkward_data)
            )
        return plans

    return run_query


def find_shuffles(plan):
    return re.findall(r"\bExchange (.*)", plan)


def get_operator_after_scan(plan):
    return re.findall("HashAggregate|Sort|Exchange|FileScan", plan)[-2]


def test_partition_count_scales_with_input_size(spark, awkward_data, tmp_path):
    path = str(tmp_path / "two words")
    partition_counts = []
    with overridden(spark, {TASK_INPUT_BYTES_CONF: "1000"}):
        for _ in range(2):
            Dataset(spark, awkward_data).status_archive.write.parquet(
                path, mode="append"
            )
            partition_counts.append(
                spread(spark.read.parquet(path), "station_id").rdd.getNumPartitions()
            )
    assert partition_counts[1] in (2 * partition_counts[0] - 1, 2 * partition_counts[0])


def test_lag_audit_does_not_shuffle_or_store_report_level_rows(plans_of):
    count_plan, result_plan = plans_of("feed_lag_hourly")
    assert not any("last_reported" in shuffle for shuffle in find_shuffles(count_plan))
    assert "station_id" not in result_plan


def test_smoothing_repartitions_by_input_size_to_aggregate_and_sort(plans_of):
    (plan,) = plans_of("smoothed_utilization")
    assert get_operator_after_scan(plan) == "Exchange"
    assert ["REPARTITION_BY_NUM" in shuffle for shuffle in find_shuffles(plan)] == [
        True,
        True,
    ]


@pytest.mark.parametrize("name", ["hourly_station_grid", "hourly_fleet_snapshot"])
def test_large_history_is_shuffled_before_hourly_aggregation(plans_of, name):
    nodes = re.findall(
        r"HashAggregate|Exchange|FileScan.*last_reported", plans_of(name)[-1]
    )
    assert {node for node, child in zip(nodes, nodes[1:]) if "FileScan" in child} == {
        "Exchange"
    }


def test_skewed_key_keeps_partial_aggregation_before_shuffle(spark, tmp_path):
    spark.range(200_000).selectExpr("id", "id % 2 * id AS key").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    with overridden(spark, {TASK_INPUT_BYTES_CONF: "50000"}):
        assert repartition_for_aggregation(df, "key") is df
        assert repartition_for_aggregation(df, "id") is not df


def assert_gzipped_copy(df, csv_dir):
    parts = list(csv_dir.glob("part-*"))
    assert parts and all(part.name.endswith(".csv.gz") for part in parts)
    headers = {
        gzip.decompress(part.read_bytes()).decode().partition("\n")[0] for part in parts
    }
    assert headers == {",".join(df.columns)}
    csv_df = read_csv(df.sparkSession, str(csv_dir), df.schema)
    assert sorted(map(repr, csv_df.collect())) == sorted(map(repr, df.collect()))


def test_only_large_usage_tables_are_exported_as_gzipped_csv(
    spark, awkward_data, tmp_path
):
    topics = Dataset(spark, awkward_data).topics
    with overridden(spark, {PLAIN_CSV_LIMIT_CONF: "1"}), own_schema(spark) as schema:
        tables = run_usage_report(spark, topics, str(tmp_path), schema=schema)
    assert_gzipped_copy(tables[JOINED_DATA], tmp_path / "csv" / JOINED_DATA)
    assert any((tmp_path / "csv" / "system_utilization").glob("*.csv"))


def test_unusual_readings_uses_two_shuffles_and_no_scratch_table(plans_of):
    (plan,) = plans_of("unusual_readings")
    assert len(find_shuffles(plan)) == 2 and get_operator_after_scan(plan) == "Exchange"


def test_history_is_seeded_with_one_shuffle(plans_of):
    seed_plan = plans_of("expire_status_history")[0]
    assert (
        len(find_shuffles(seed_plan)) == 1
        and get_operator_after_scan(seed_plan) == "Exchange"
    )


def test_archived_and_loaded_readings_are_stored_with_zstd(
    spark, awkward_data, tmp_path
):
    dataset = Dataset(spark, awkward_data)
    history = StatusHistory(spark, str(tmp_path))
    with overridden(spark, LARGE_DATA_CONF):
        history.seed(dataset.status_archive)
        history.start_load(dataset.topics.status.stream(spark)).wait()
    inventory_df = history.inventory().drop("status_date", "first_offset", "data_files")
    assert_tables_equal(
        inventory_df.toArrow(),
        run_reference_query("archive_status_increment", awkward_data),
    )
    footers = map(
        pq.read_metadata, (tmp_path / "status_history" / "data").rglob("*.parquet")
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_archived_reports_are_shuffled_once_and_merged_only_on_key_conflict(plans_of):
    seed_plan, *_, result_plan = plans_of("merge_status_reports")
    assert (
        len(find_shuffles(seed_plan)) == 1
        and get_operator_after_scan(seed_plan) == "Exchange"
    )
    assert re.search(r"BroadcastHashJoin \[xxhash64.*LeftAnti", result_plan)


def test_publish_and_report_gzips_large_csv_output(spark, awkward_data, tmp_path):
    landings = Dataset(spark, awkward_data).landings
    with overridden(spark, {PLAIN_CSV_LIMIT_CONF: "1"}), own_schema(spark) as schema:
        tables = publish_and_report(spark, landings, str(tmp_path), schema=schema)
    assert_gzipped_copy(tables[JOINED_DATA], tmp_path / "csv" / JOINED_DATA)


def test_export_limits_file_size_for_large_messages(spark, tmp_path):
    messages = [
        made_up.message(n, made_up.START_EPOCH_SECONDS, station_id=f"{n:02000}")
        for n in range(100)
    ]
    dataset = Dataset(
        spark, made_up.write_dataset(tmp_path / "in", {"status_topic": messages})
    )
    with overridden(spark, {CSV_FILE_BYTES_CONF: "20000"}):
        exported = export_raw_feeds(spark, dataset.topics, str(tmp_path)).collect()
    assert sorted(row.message.encode() for row in exported) == [
        msg["value"] for msg in messages
    ]
    assert (
        max(part.stat().st_size for part in tmp_path.glob("raw_messages/*.csv"))
        <= 20_000
    )


def test_large_backtests_fit_forests_sequentially(spark, awkward_data, monkeypatch):
    backtest = catalog()["forecast_backtest"]
    thread_ids = []
    parallel_rows = backtest(spark, awkward_data).collect()

    def replay_spy(examples, test_date, replay=evaluation._replay):
        thread_ids.append(threading.get_ident())
        return replay(examples, test_date)

    monkeypatch.setattr(evaluation, "_replay", replay_spy)
    monkeypatch.setattr(evaluation, "_EXAMPLES_SIDE_BY_SIDE", 1)
    sequential_rows = backtest(spark, awkward_data).collect()
    assert [row[:3] for row in sequential_rows] == [row[:3] for row in parallel_rows]
    assert [row[3:] for row in sequential_rows] == [
        pytest.approx(row[3:]) for row in parallel_rows
    ]
    assert len(thread_ids) == 3 and len(set(thread_ids)) == 1
