"""Approximate analytics using sketches and sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock, draws
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization

# 2 ** 14 hashes: exact up to that many stations, then 0.8% standard error in 128 kB.
_SKETCH_LG_NOM_ENTRIES = 14

# The relative rank error of each hourly quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def build_daily_station_sketches(status: DataFrame) -> DataFrame:
    """Return each date's reading count and station theta sketch. Duplicates do not affect the sketch."""
    by_date = grains.with_status_date(grains.usable(status)).groupBy("status_date")
    # Hash the id first: sketches ignore the empty string, which is a valid station id.
    sketch = F.theta_sketch_agg(F.xxhash64("station_id"), _SKETCH_LG_NOM_ENTRIES)
    return by_date.agg(F.count("*").alias("readings"), sketch.alias("stations"))


def _estimate_distinct_stations() -> Column:
    return F.theta_sketch_estimate(
        F.theta_union_agg("stations", _SKETCH_LG_NOM_ENTRIES)
    )


def estimate_stations_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate distinct station count for an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("status_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(_estimate_distinct_stations().alias("stations"))


def active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct station count for each date and its trailing 7-day window."""
    window_ends = F.explode(F.sequence("status_date", F.date_add("status_date", 6)))
    by_window = sketches.select(window_ends.alias("status_date"), "stations").groupBy(
        "status_date"
    )
    daily = sketches.select(
        "status_date",
        "readings",
        F.theta_sketch_estimate("stations").alias("stations_1d"),
    )
    return daily.join(
        by_window.agg(_estimate_distinct_stations().alias("stations_7d")), "status_date"
    )


def estimate_utilization_quantiles(status: DataFrame) -> DataFrame:
    """Estimate the hourly 10th, 50th and 90th percentiles of utilization, without deduplicating."""
    rates = status.filter(clock.is_valid_epoch("last_reported")).select(
        clock.hour_start("last_reported").alias("hour_start"),
        utilization().alias("rate"),
    )
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "rate", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    by_hour = rates.filter(F.col("rate").isNotNull()).groupBy("hour_start")
    return by_hour.agg(
        F.count("*").alias("readings"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )


def find_heavy_hitter_stations(status: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the stations that account for at least `min_percent` percent of a date's rows.

    Partial aggregation before the shuffle makes exact counts as cheap as estimates. At most
    100 / min_percent stations can qualify, so only that many per date are joined to the daily total.
    """
    received_date = clock.utc_date(F.unix_seconds("received_at")).alias("received_date")
    counts = grains.drop_missing_station_ids(status).groupBy(
        received_date, "station_id"
    )
    counts = counts.agg(F.count("*").alias("estimated_readings"))
    totals = counts.groupBy("received_date").agg(
        F.sum("estimated_readings").alias("day_readings")
    )
    rank_window = Window.partitionBy("received_date").orderBy(
        F.desc("estimated_readings")
    )
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    candidates = ranked.filter(F.col("place") <= 100 // min_percent).drop("place")
    is_heavy_hitter = (
        F.col("estimated_readings") * 100 >= F.col("day_readings") * min_percent
    )
    return candidates.join(totals, "received_date").filter(is_heavy_hitter)


def sample_reports(
    status: DataFrame, fraction: float = 0.1, seed: int = draws.SEED
) -> DataFrame:
    """Sample reports deterministically. Sampling by key means only the sampled rows are shuffled."""
    sampled = status.filter(draws.uniform(*grains.REPORT_KEY, seed=seed) < fraction)
    return grains.reports(sampled, "msg_offset", BIKES_COLUMN, DOCKS_COLUMN)
