"""Forecast evaluation: the persistence baseline, backtests and errors by segment."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.forecasting.examples import HOURLY_FEATURES, with_next_period
from kickstand.forecasting.model import (
    build_random_forest,
    has_all_features,
    training_set,
)
from kickstand.functions import clock
from kickstand.functions.measures import mean_absolute_error, root_mean_squared_error
from kickstand.parallel import MAX_CONCURRENCY, run_in_parallel
from kickstand.sources.frames import create_literal_df
from kickstand.sources.scratch import materialize

_LABEL_COLUMN = "next_utilization"
_BACKTEST_SCHEMA = (
    "test_date date, train_count bigint, test_count bigint, persistence_rmse double, "
    "mean_rmse double, rmse double, mae double"
)

# Each fit caches its own bagged copy of the examples. If the copies together exceed memory, they
# are reread from disk at every tree level, so only small training sets are fitted concurrently.
_EXAMPLES_SIDE_BY_SIDE = 1_500_000


def persistence_error(status: DataFrame) -> DataFrame:
    """Return one row of error metrics for the persistence forecast of end-of-day utilization."""
    days = with_next_period(
        grains.station_days(status), "status_date", "utilization_rate"
    )
    error = F.col("next.utilization_rate") - F.col("utilization_rate")
    return days.agg(
        F.count(error).alias("pairs"),
        mean_absolute_error(error).alias("mae"),
        root_mean_squared_error(error).alias("rmse"),
        F.max(F.abs(error)).alias("max_error"),
    )


def backtest(hourly_examples: DataFrame, days: int = 3) -> DataFrame:
    """Run a walk-forward backtest: for each of the latest dates, train on all earlier dates."""
    spark = hourly_examples.sparkSession
    label_date = clock.utc_date(F.unix_seconds("hour_start") + clock.SECONDS_PER_HOUR)
    complete = hourly_examples.filter(has_all_features(HOURLY_FEATURES))
    examples = materialize(complete.withColumn("label_date", label_date), "examples")
    # Fetch one extra date and drop the earliest: it is either surplus or has no training data.
    latest_dates = (
        examples.select("label_date").distinct().orderBy(F.desc("label_date"))
    )
    test_dates = sorted(row.label_date for row in latest_dates.take(days + 1))[1:]
    concurrency = max(
        1, min(MAX_CONCURRENCY, _EXAMPLES_SIDE_BY_SIDE // (examples.count() or 1))
    )
    rows = run_in_parallel(
        spark, (partial(_replay, examples, day) for day in test_dates), concurrency
    )
    return create_literal_df(spark, rows, _BACKTEST_SCHEMA)


def _replay(examples: DataFrame, test_date: date) -> tuple:
    train_df = examples.filter(F.col("label_date") < test_date)
    with training_set(train_df, HOURLY_FEATURES, _LABEL_COLUMN) as training:
        (mean_label,) = training.rows.agg(F.avg(_LABEL_COLUMN)).first()
        model = training.fit(build_random_forest())
    label = F.col(_LABEL_COLUMN)
    metrics = model.score(examples.filter(F.col("label_date") == test_date)).agg(
        F.count("*"),
        root_mean_squared_error(F.col("current_utilization") - label),
        root_mean_squared_error(mean_label - label),
        root_mean_squared_error(F.col("prediction") - label),
        mean_absolute_error(F.col("prediction") - label),
    )
    return test_date, training.count, *metrics.first()


def compute_errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute next-hour test errors per segment for the model and the persistence baseline.

    Rows are segmented by hour of day, and by capacity and percent full in buckets of 10. `segment`
    is the bucket's lower bound; `bias` is positive where the forecasts are too high.
    """
    segments = {
        "hour_of_day": F.col("hour_of_day").cast("bigint"),
        "capacity": F.floor(F.col("capacity") / 10) * 10,
        "percent_full": F.floor(F.col("current_utilization") * 10) * 10,
    }
    errors = {
        "error": F.col("prediction") - F.col(_LABEL_COLUMN),
        "persistence_error": F.col("current_utilization") - F.col(_LABEL_COLUMN),
    }
    test_df = predictions.filter("is_test").withColumns({**segments, **errors})
    unpivoted = test_df.unpivot(list(errors), list(segments), "dimension", "segment")
    return unpivoted.groupBy("dimension", "segment").agg(
        F.count("*").alias("examples"),
        F.avg("error").alias("bias"),
        mean_absolute_error(F.col("error")).alias("mae"),
        root_mean_squared_error(F.col("error")).alias("rmse"),
        root_mean_squared_error(F.col("persistence_error")).alias("persistence_rmse"),
    )
