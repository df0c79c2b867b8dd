"""Test the sliced operators against pure-Python references over each key's full series."""

import itertools
import operator
import random
import statistics

import pytest
from pyspark.sql import functions as F

from kickstand.operators import quantiles
from kickstand.operators.asof import asof_join_by_key, asof_join_series
from kickstand.operators.lookup import BROADCAST_LIMIT_CONF, LookupTable
from kickstand.operators.rolling import with_rolling_stats
from kickstand.operators.salting import salt_join_keys
from kickstand.operators.smoothing import with_exponential_smoothing
from kickstand.operators.timeline import Timeline, with_even_slices
from tests.plain import frame
from tests.settings import overridden

TIMELINE = Timeline("key", "time", "slice")


def generate_time_series(seed):
    """Return sorted (time, value) pairs per key, with long and short runs, nulls and gaps."""
    rng, series = random.Random(seed), {}
    for key, length in (("hot", 400), ("sparse", 25), ("single", 1)):
        value, series[key] = None, []
        for time in sorted(rng.sample(range(1000), length)):
            value = rng.choice([None, 0, 1, 5]) if rng.random() < 0.25 else value
            series[key].append((time, value))
    return series


SERIES = generate_time_series(1)


def make_series_df(spark, series, time_scale=1):
    rows = [
        (key, time * time_scale, value) for key in series for time, value in series[key]
    ]
    return frame(spark, rows, "key string, time bigint, value int")


@pytest.fixture(params=[1, 20, 10_000])
def sliced(spark, request):
    return make_series_df(spark, SERIES).withColumn(
        "slice", F.floor(F.col("time") / request.param)
    )


def index_by_point(df, get_value):
    indexed = {(row.key, row.time): get_value(row) for row in df.collect()}
    assert len(indexed) == df.count()
    return indexed


def test_previous_row(sliced):
    expected = {
        (key, time): previous
        for key, points in SERIES.items()
        for previous, (time, _) in zip([None, *points], points)
    }
    result_df = TIMELINE.with_previous(sliced, "time", "value")
    assert index_by_point(result_df, lambda row: row.previous) == expected


@pytest.mark.parametrize(
    "backwards, counts", [(False, operator.le), (True, operator.ge)]
)
def test_running_total(sliced, backwards, counts):
    expected = {
        (key, time): sum(
            value or 0 for other_time, value in points if counts(other_time, time)
        )
        for key, points in SERIES.items()
        for time, _ in points
    }
    result_df = TIMELINE.with_running(
        sliced, "total", "sum", "value", backwards=backwards
    )
    assert index_by_point(result_df, lambda row: row.total or 0) == expected


def test_runs_group_consecutive_equal_values(sliced):
    expected = []
    for key, points in SERIES.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(points, key=lambda point: point[1])
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append(
                (key, run[0][0], run[-1][0], next_run[0][0], len(run), run[0][1])
            )
    runs_df = TIMELINE.runs(sliced, ["value"])
    runs_df = runs_df.select(
        "key", "run_first", "run_last", "run_next", "run_rows", "value"
    )
    assert sorted(map(tuple, runs_df.collect())) == sorted(expected)


def test_even_slices_are_ordered_and_balanced_despite_outliers(spark):
    offsets_df = spark.range(10_000).select((F.col("id") * F.col("id")).alias("offset"))
    offsets_df = offsets_df.union(frame(spark, [(2**62,)], "offset bigint"))
    slices = [
        row.slice
        for row in sorted(with_even_slices(offsets_df, "offset", 10).collect())
    ]
    assert slices == sorted(slices)
    assert max(slices.count(slice_id) for slice_id in set(slices)) < 1_600


@pytest.mark.parametrize("span", [1, 7, 100])
def test_rolling_stats(spark, span):
    result_df = with_rolling_stats(
        make_series_df(spark, SERIES), "key", "time", "value", span
    )
    actual = index_by_point(result_df, lambda row: row[3:])
    for key, points in SERIES.items():
        for time, _ in points:
            values = [
                value
                for ts, value in points
                if 0 <= time - ts < span and value is not None
            ]
            stats = (
                (statistics.mean(values), min(values), max(values))
                if values
                else (None,) * 3
            )
            assert actual.pop((key, time)) == pytest.approx((len(values), *stats))
    assert not actual


@pytest.mark.parametrize("alpha", [0.01, 0.3, 0.999])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, alpha):
    rng = random.Random(2)
    values = [rng.choice([0.0, 0.25, 1.0, -1.0, 999.0]) for _ in range(5_000)]
    points = [("a", *point) for point in enumerate(values)]
    rows = frame(spark, points, "key string, time int, value double")
    rows = sorted(
        with_exponential_smoothing(rows, "key", "time", "value", alpha).collect()
    )
    expected = itertools.accumulate(
        values, lambda level, value: alpha * value + (1 - alpha) * level
    )
    assert [row.smoothed for row in rows] == pytest.approx(
        list(expected), rel=1e-10, abs=1e-12
    )


def test_exact_quantiles(spark):
    histogram_df = quantiles.build_histogram(
        make_series_df(spark, SERIES), ["key"], "time"
    )
    result_df = histogram_df.groupBy("key").agg(
        quantiles.median("time"), quantiles.percentile("time", 95)
    )
    for key, median, p95 in result_df.collect():
        times = [time for time, _ in SERIES[key]]
        assert median == statistics.median(times)
        ranked = enumerate(times, 1)
        assert p95 == next(
            time for rank, time in ranked if rank * 100 >= 95 * len(times)
        )


def test_asof_join_series_matches_latest_point_within_tolerance(spark):
    timestamps = [time for time, _ in SERIES["sparse"]]
    series_df = frame(spark, [(ts,) for ts in timestamps], "since bigint")
    joined_df = asof_join_series(
        make_series_df(spark, SERIES), "time", series_df, "since", 30
    )
    assert index_by_point(joined_df, lambda row: row.since) == {
        (key, time): max(
            (ts for ts in timestamps if 0 <= time - ts <= 30), default=None
        )
        for key, points in SERIES.items()
        for time, _ in points
    }


def test_asof_join_by_key_returns_last_known_value(spark):
    changes = generate_time_series(3)
    time_scale = 3_600
    changes_df = make_series_df(spark, changes, time_scale).toDF(
        "key", "since", "known"
    )
    joined_df = asof_join_by_key(
        make_series_df(spark, SERIES, time_scale),
        "time",
        changes_df,
        "since",
        "key",
        "known",
    )
    assert index_by_point(joined_df, lambda row: row.known) == {
        (key, time * time_scale): [
            None,
            *(value for ts, value in changes[key] if ts <= time),
        ][-1]
        for key, points in SERIES.items()
        for time, _ in points
    }


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, no_broadcast):
    facts_df = spark.range(8_000).withColumn("key", F.when(F.col("id") > 0, "hot"))
    lookup = LookupTable(
        frame(spark, [("hot", 1), (None, 2)], "key string, value int"), "key"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = lookup.join(facts_df, "left").withColumn("task", F.spark_partition_id())
        rows = sorted(rows.collect())
    assert [row.value for row in rows] == [None] + [1] * 7_999
    assert max(sum(row.task == task for row in rows) for task in range(8)) < 4_000


def test_salts_only_hot_keys_including_null(spark):
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, -1).when(remainder == 1, F.col("id"))
    facts_df, lookup_df = salt_join_keys(
        spark.range(9_000).withColumn("key", key),
        spark.range(-1, 9_000).toDF("key"),
        ["key"],
    )
    assert (
        facts_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0]
        < 9_000 / 16
    )
    replicated_keys_df = lookup_df.groupBy("key").count().filter("count > 1")
    assert [row.key for row in replicated_keys_df.collect()] == [-1]


@pytest.mark.parametrize("stored", [False, True])
def test_broadcast_limit_applies_to_uncompressed_lookup_size(spark, stored):
    df = spark.range(1_000).withColumn("text", F.repeat(F.lit("x"), 1_000))
    lookup = LookupTable(df, "id", stored=stored)
    assert lookup.is_broadcast
    with overridden(spark, {BROADCAST_LIMIT_CONF: "1000000"}):
        assert not lookup.is_broadcast


def test_lookup_rejects_joins_incompatible_with_salting(spark):
    lookup = LookupTable(spark.range(1), "id", stored=True)
    with pytest.raises(ValueError):
        lookup.join(spark.range(1), "full")
    with pytest.raises(TypeError):
        lookup.join(spark.range(1).select(F.col("id").cast("int")))
