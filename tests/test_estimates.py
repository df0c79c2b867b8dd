"""Test that approximate aggregations and samples stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from kickstand.analytics import estimates
from kickstand.plans import network, stations
from tests.plain import run_sql

VALID_STATUS_FILTER = (
    "station_id IS NOT NULL AND last_reported BETWEEN 0 AND 253402300799"
)


def test_station_counts_are_exact_at_low_cardinality(spark, awkward_data):
    reports = run_sql(
        f"SELECT station_id, last_reported // 86400 AS day FROM status_archive WHERE {VALID_STATUS_FILTER}",
        awkward_data,
    )
    daily_ids = defaultdict(list)
    for row in reports.to_pylist():
        daily_ids[row["day"]].append(row["station_id"])
    rolling_7d_ids = {
        day: {
            station_id
            for lag in range(7)
            for station_id in daily_ids.get(day - lag, [])
        }
        for day in daily_ids
    }
    expected = {
        day: (len(ids), len(set(ids)), len(rolling_7d_ids[day]))
        for day, ids in daily_ids.items()
    }
    actual = network.approx_active_stations(spark, awkward_data).collect()
    assert {
        (row.status_date - date(1970, 1, 1)).days: row[1:] for row in actual
    } == expected


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    status_df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("station_id"),
        (F.floor(F.col("id") / 150_000) * 86_400).alias("last_reported"),
    )
    sketches_df = estimates.build_daily_station_sketches(status_df)
    sketches_with_duplicates_df = estimates.build_daily_station_sketches(
        status_df.union(status_df).repartition(3)
    )
    counts = sorted(estimates.active_stations(sketches_df).collect())
    counts_with_duplicates = sorted(
        estimates.active_stations(sketches_with_duplicates_df).collect()
    )
    assert [row[2:] for row in counts] == [row[2:] for row in counts_with_duplicates]
    assert counts[1][2:] == pytest.approx((150_000, 200_000), rel=0.03)
    range_estimate_df = estimates.estimate_stations_between(
        sketches_df, date(1970, 1, 1), date(1970, 1, 2)
    )
    assert range_estimate_df.first().stations == counts[1].stations_7d


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_rates = run_sql(
        """
        SELECT last_reported // 3600 * 3600 AS hour, list(rate ORDER BY rate) AS rates
        FROM (SELECT *, num_bikes_available::BIGINT AS bikes,
                     bikes / nullif(bikes + num_docks_available, 0) AS rate
              FROM status_archive)
        WHERE rate IS NOT NULL AND last_reported BETWEEN 0 AND 253402300799 GROUP BY ALL
        """,
        data_dir,
    )
    expected = {row["hour"]: row["rates"] for row in hourly_rates.to_pylist()}
    actual_df = network.approx_utilization_quantiles(spark, data_dir)
    for row in actual_df.withColumn(
        "hour_start", F.unix_seconds("hour_start")
    ).collect():
        rates = expected.pop(row.hour_start)
        assert row.readings == len(rates)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [rank for rank, rate in enumerate(rates, 1) if rate == estimate]
            assert (
                min(abs(rank - quantile * len(rates)) for rank in ranks)
                <= 0.01 * len(rates) + 1
            )
    assert not expected


def test_sampling_is_deterministic_and_selects_ten_percent(spark, small_data):
    reports = run_sql(
        f"""
        SELECT station_id, last_reported, msg_offset, num_bikes_available, num_docks_available
        FROM status_archive WHERE {VALID_STATUS_FILTER}
        QUALIFY row_number() OVER (
            PARTITION BY station_id, last_reported ORDER BY msg_offset DESC) = 1
        """,
        small_data,
    )
    reports = {tuple(row.values()) for row in reports.to_pylist()}
    sample = sorted(map(tuple, stations.sample_readings(spark, small_data).collect()))
    assert len(set(sample)) == len(sample) and set(sample) <= reports
    for get_group_key in (
        lambda row: None,
        lambda row: row[0],
        lambda row: row[1] // 86_400,
    ):
        sample_counts = Counter(map(get_group_key, sample))
        for key, count in Counter(map(get_group_key, reports)).items():
            assert abs(sample_counts[key] - count / 10) <= 5 + 2 * math.sqrt(count)
    repartitioned_df = spark.read.parquet(
        f"{small_data}/status_archive.parquet"
    ).repartition(5)
    assert (
        sorted(map(tuple, estimates.sample_reports(repartitioned_df).collect()))
        == sample
    )
