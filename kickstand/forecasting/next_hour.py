"""Next-hour models, trained and evaluated on a chronological train/test split."""

import math

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.forecasting.examples import HOURLY_FEATURES
from kickstand.forecasting.model import (
    Forecaster,
    build_random_forest,
    has_all_features,
)
from kickstand.functions import clock
from kickstand.functions.measures import mean_absolute_error, root_mean_squared_error
from kickstand.sources.scratch import materialize

_TEST_DATE_DIVISOR = 5


def split_by_date(hourly_examples: DataFrame) -> DataFrame:
    """Materialize the examples with all features and flag the latest 20% of dates as `is_test`."""
    examples = materialize(
        hourly_examples.filter(has_all_features(HOURLY_FEATURES)), "examples"
    )
    day = clock.utc_date(F.unix_seconds("hour_start"))
    dates = examples.select(day.alias("day")).distinct()
    test_dates = dates.orderBy(F.desc("day")).limit(
        math.ceil(dates.count() / _TEST_DATE_DIVISOR)
    )
    (first_test_date,) = test_dates.agg(F.min("day")).first()
    return examples.withColumn("is_test", day >= F.lit(first_test_date))


def fit_utilization_model(examples: DataFrame) -> Forecaster:
    """Fit the next-hour utilization model on the training rows.

    A shallow forest has too few leaves to reproduce the current utilization precisely, so it is
    fitted to the residual of the persistence baseline.
    """
    train_df = examples.filter(~F.col("is_test"))
    baseline = "current_utilization"
    return Forecaster.fit(
        train_df, HOURLY_FEATURES, "next_utilization", _build_hourly_forest(), baseline
    )


def compare_with_baselines(predictions: DataFrame) -> DataFrame:
    """Return one row of test errors for the model and the persistence and train-mean baselines."""
    label = F.col("next_utilization")
    train_df = predictions.filter(~F.col("is_test"))
    train_count, mean_label = train_df.agg(F.count("*"), F.avg(label)).first()
    errors = {
        "model": F.col("prediction") - label,
        "persistence": F.col("current_utilization") - label,
        "mean": F.lit(mean_label).cast("double") - label,
    }
    return predictions.filter("is_test").agg(
        F.lit(train_count).cast("bigint").alias("train_count"),
        F.count("*").alias("test_count"),
        *(
            root_mean_squared_error(error).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
        *(
            mean_absolute_error(error).alias(f"{name}_mae")
            for name, error in errors.items()
        ),
    )


def predict_empty_probability(hourly_examples: DataFrame) -> DataFrame:
    """For the test dates, predict the probability that a station has no bikes in the next hour.

    The classifier is a probability forest: on a binary label, regression trees make the same
    splits as Gini trees, and a leaf's mean is its fraction of positive labels.
    """
    examples = split_by_date(hourly_examples)
    label = F.col("next_empty").cast("int")
    train_df = examples.filter(~F.col("is_test")).withColumn("empty", label)
    model = Forecaster.fit(train_df, HOURLY_FEATURES, "empty", _build_hourly_forest())
    predictions = model.score(examples.filter("is_test"), "risk")
    return predictions.select("station_id", "hour_start", "next_empty", "risk")


def _build_hourly_forest() -> RandomForestRegressor:
    """Build a forest with few trees, which is sufficient for the large hourly training set.

    Feature subsampling is disabled because every split must consider current_utilization.
    """
    return build_random_forest(num_trees=5).setParams(
        featureSubsetStrategy="all", minInstancesPerNode=20
    )
