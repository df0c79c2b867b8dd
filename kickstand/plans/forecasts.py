"""Queries that build labelled examples, train models and evaluate them."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import fleet
from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_topics
from kickstand.forecasting import drift, evaluation, examples, next_hour, rhythms
from kickstand.forecasting.model import has_all_features
from kickstand.jobs import forecast
from kickstand.sources.dataset import Dataset
from kickstand.sources.scratch import create_scratch_dir


def forecast_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and dispersion of end-of-day station utilization per date."""
    return fleet.daily_trend(
        *decode_topics(spark, Dataset(spark, data_dir).topics, READING_FIELDS)
    )


def forecast_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast job's examples: daily readings with the next row's utilization and weather."""
    feed_dfs = decode_topics(spark, Dataset(spark, data_dir).topics, READING_FIELDS)
    return examples.build_next_row_examples(*feed_dfs)


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full forecast job and return each example's train/test assignment and prediction."""
    topics = Dataset(spark, data_dir).topics
    return forecast.run_forecast(
        spark, topics, create_scratch_dir(spark, "forecast")
    ).predictions()


def forecast_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast job's saved run record: test errors, feature importances and split sizes."""
    run = forecast.ForecastRun.train(spark, Dataset(spark, data_dir).topics)
    return run.save_record(create_scratch_dir(spark, "forecast"))


def forecast_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the five features in the forecast job's model."""
    run = forecast.ForecastRun.train(spark, Dataset(spark, data_dir).topics)
    return run.save_importances(create_scratch_dir(spark, "forecast"))


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 distinct rows from a 10% sample of the forecast job's test predictions."""
    return forecast.ForecastRun.train(spark, Dataset(spark, data_dir).topics).preview()


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every station with the model both before and after a save/load round trip."""
    topics = Dataset(spark, data_dir).topics
    output_dir = create_scratch_dir(spark, "forecast")
    run = forecast.ForecastRun.train(spark, topics, test_share=0)
    run.save_model(output_dir)
    scored_df = forecast.forecast_stations(
        spark, topics, forecast.model_path(output_dir)
    )
    return run.model.score(scored_df, "prediction_before_save")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reports to an 80/20 train/test split that is stable across reruns and new data."""
    return examples.assign_train_test_split(Dataset(spark, data_dir).status_archive)


def persistence_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of a persistence (no-change) forecast, the baseline for daily models."""
    return evaluation.persistence_error(Dataset(spark, data_dir).status_archive)


def next_day_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five features per station and date, labelled with the station's next daily reading."""
    examples_df = examples.build_next_day_examples(*Dataset(spark, data_dir).archives)
    return forecast.build_feature_vectors(
        examples_df, create_scratch_dir(spark, "features")
    )


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for each forest size and depth, and save the best model."""
    examples_df = examples.build_next_day_examples(*Dataset(spark, data_dir).archives)
    return forecast.run_tuning(examples_df, create_scratch_dir(spark, "tuning"))


def next_hour_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each station-hour with the next clock hour's utilization and weather."""
    return examples.next_hour_examples(*Dataset(spark, data_dir).archives)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour utilization, training on earlier dates and testing on the latest 20%."""
    examples_df = next_hour_examples(spark, data_dir)
    predictions_df = forecast.run_next_hour_forecast(
        examples_df, create_scratch_dir(spark, "next-hour")
    )
    utilization_cols = ["current_utilization", "next_utilization", "prediction"]
    return predictions_df.select(
        "station_id", "hour_start", "is_test", *utilization_cols
    )


def coming_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the upcoming hour for every station with the saved and reloaded next-hour model."""
    output_dir = create_scratch_dir(spark, "coming-hour")
    model_path = forecast.next_hour_model_path(output_dir)
    examples_df = next_hour.split_by_date(next_hour_examples(spark, data_dir))
    next_hour.fit_utilization_model(examples_df).save(model_path)
    return forecast.write_next_hour_forecasts(
        *Dataset(spark, data_dir).archives, model_path, output_dir
    )


def forecast_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between live messages and the daily model's training data."""
    dataset = Dataset(spark, data_dir)
    features = examples.DAILY_FEATURES
    training_df = examples.build_next_day_examples(*dataset.archives).filter(
        has_all_features(features)
    )
    status_df, _, weather_df = decode_topics(spark, dataset.topics, grains.REPORT_KEY)
    readings_df = grains.usable(status_df).select(*grains.REPORT_KEY)
    live_df = examples.DailyFeatures(dataset.info_archive, weather_df).add_to(
        readings_df
    )
    return drift.compute_feature_drift(training_df, live_df, features)


def forecast_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-hour model's test errors by hour of day, station size and fill level."""
    examples_df = next_hour.split_by_date(next_hour_examples(spark, data_dir))
    return evaluation.compute_errors_by_segment(
        next_hour.fit_utilization_model(examples_df).score(examples_df)
    )


def empty_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a station is empty an hour later, for the latest 20% of dates."""
    return next_hour.predict_empty_probability(next_hour_examples(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining and return the errors for each of the three latest dates."""
    return evaluation.backtest(next_hour_examples(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily usage profile."""
    return rhythms.cluster_stations(Dataset(spark, data_dir).status_archive)
