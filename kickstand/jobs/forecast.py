"""Jobs that train, save and apply the utilization models."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_topics
from kickstand.forecasting import examples, next_hour, tuning
from kickstand.forecasting.examples import DAILY_FEATURES, FEATURE_TITLES, feature_array
from kickstand.forecasting.model import (
    Forecaster,
    build_random_forest,
    has_all_features,
)
from kickstand.functions import draws
from kickstand.functions.measures import mean_absolute_error, root_mean_squared_error
from kickstand.parallel import run_in_parallel
from kickstand.sources.frames import create_literal_df
from kickstand.sources.handover import write_csv, write_json
from kickstand.sources.scratch import freed_afterwards, materialize, temporarily
from kickstand.sources.table import Snapshot
from kickstand.sources.topics import Topics

TEST_FRACTION = 0.2
PREVIEW_FRACTION = 0.1
PREVIEW_ROWS = 20

_EXAMPLE_KEY = ("station_id", "status_date", "info_offset")
_LABEL_COLUMN = "utilization_rate"
_PREVIEW_COLUMNS = ("features", _LABEL_COLUMN, "prediction", "station_id", "name")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastRun:
    """A train/test split and its fitted random forest, used to produce all outputs of a run."""

    examples: DataFrame
    model: Forecaster

    @classmethod
    def train(
        cls, spark: SparkSession, topics: Topics, test_share: float = TEST_FRACTION
    ) -> "ForecastRun":
        """Build examples from the topics, hold out a test set and fit the model on the rest."""
        df = examples.build_next_row_examples(
            *decode_topics(spark, topics, READING_FIELDS)
        )
        df = df.withColumn("is_test", draws.uniform(*_EXAMPLE_KEY) < test_share)
        df = materialize(df, "examples")
        train_df = df.filter(~F.col("is_test"))
        return cls(
            df,
            Forecaster.fit(
                train_df, DAILY_FEATURES, _LABEL_COLUMN, build_random_forest()
            ),
        )

    def predictions(self) -> DataFrame:
        """Return each example with no missing features, with its `is_test` flag and prediction."""
        scored = self.model.score(
            self.examples.filter(has_all_features(DAILY_FEATURES))
        )
        return scored.select(
            *_EXAMPLE_KEY,
            "name",
            feature_array(),
            _LABEL_COLUMN,
            "is_test",
            "prediction",
        )

    def preview(self) -> DataFrame:
        """Return a small, deduplicated sample of the test predictions."""
        is_sampled = (
            draws.uniform(*_EXAMPLE_KEY, seed=draws.SEED + 1) < PREVIEW_FRACTION
        )
        sample = (
            self.predictions()
            .filter(F.col("is_test") & is_sampled)
            .select(*_PREVIEW_COLUMNS)
            .distinct()
        )
        return sample.orderBy(draws.uniform(*_PREVIEW_COLUMNS)).limit(PREVIEW_ROWS)

    def save_model(self, output: str) -> None:
        """Overwrite <output>/model with the fitted model."""
        self.model.save(model_path(output))

    def save_predictions(self, output: str) -> None:
        """Overwrite the CSV exports of the test predictions and their preview."""
        test_predictions = (
            self.predictions().filter("is_test").select(*_PREVIEW_COLUMNS)
        )
        for name, df in (
            ("predictions", test_predictions),
            ("predictions_preview", self.preview()),
        ):
            write_csv(
                df.withColumn("features", F.to_json("features")), f"{output}/{name}"
            )

    def save_importances(self, output: str) -> DataFrame:
        """Overwrite the feature importances CSV and return the importances."""
        importances = list(self._titled_importances().items())
        df = create_literal_df(
            self.examples.sparkSession, importances, "feature string, importance double"
        )
        write_csv(df.toDF("Feature", "Importance"), f"{output}/feature_importances")
        return df

    def save_record(self, output: str) -> DataFrame:
        """Overwrite the run metadata JSON and read it back as a flattened row."""
        is_complete = has_all_features(DAILY_FEATURES)
        is_test = F.col("is_test")
        test_error = F.when(is_test, F.col("prediction") - F.col(_LABEL_COLUMN))
        importance_literals = (
            F.lit(item)
            for entry in self._titled_importances().items()
            for item in entry
        )
        metadata = self.model.score(self.examples).agg(
            root_mean_squared_error(test_error).alias("rmse"),
            mean_absolute_error(test_error).alias("mae"),
            F.lit(len(DAILY_FEATURES)).alias("number_of_features"),
            F.create_map(*importance_literals).alias("feature_importances"),
            F.struct(
                F.count_if(is_complete & ~is_test).alias("training_data_count"),
                F.count_if(is_complete & is_test).alias("testing_data_count"),
            ).alias("data_points"),
            F.count_if(is_complete).alias("example_count"),
            F.count_if(~is_complete).alias("skipped_count"),
        )
        path = f"{output}/run_metadata"
        write_json(metadata, path)
        saved_metadata = metadata.sparkSession.read.schema(metadata.schema).json(path)
        flattened_columns = [
            "data_points.*" if name == "data_points" else name
            for name in saved_metadata.columns
        ]
        return saved_metadata.select(flattened_columns)

    def _titled_importances(self) -> dict[str, float]:
        return {
            FEATURE_TITLES[name]: importance
            for name, importance in self.model.importances().items()
        }


def model_path(output: str) -> str:
    """Return the path of the saved daily model."""
    return f"{output}/model"


def next_hour_model_path(output: str) -> str:
    """Return the path of the saved next-hour model."""
    return f"{output}/next_hour_model"


def run_forecast(spark: SparkSession, topics: Topics, output: str) -> ForecastRun:
    """Train the daily model and overwrite the model, predictions, importances and run metadata."""
    run = ForecastRun.train(spark, topics)
    steps = (
        run.save_model,
        run.save_predictions,
        run.save_importances,
        run.save_record,
    )
    run_in_parallel(spark, (partial(step, output) for step in steps))
    return run


def forecast_stations(
    spark: SparkSession, topics: Topics, saved_model_path: str
) -> DataFrame:
    """Forecast from each station's latest report using a saved model, without retraining."""
    status, info, weather = decode_topics(spark, topics, grains.REPORT_KEY)
    by_station = grains.usable(status).groupBy("station_id")
    latest_reports = by_station.agg(F.max("last_reported").alias("last_reported"))
    features = examples.DailyFeatures(info, weather).add_to(latest_reports)
    return Forecaster.load(saved_model_path).score(
        features.select(*grains.REPORT_KEY, *DAILY_FEATURES)
    )


def build_feature_vectors(daily_examples: DataFrame, output: str) -> DataFrame:
    """Return examples with no missing features; log kept/dropped counts and write them as JSON."""
    pairs = materialize(daily_examples, "examples")
    is_complete = has_all_features(DAILY_FEATURES)
    counts = pairs.agg(F.count_if(is_complete), F.count_if(~is_complete)).first()
    log.info(
        "Kept %d pairs of station-days and dropped %d for a null feature.", *counts
    )
    report = create_literal_df(
        pairs.sparkSession, [counts], "kept_pairs bigint, dropped_pairs bigint"
    )
    write_json(report, f"{output}/feature_vector_counts")
    key_columns = ["station_id", "status_date", "label_date"]
    return pairs.filter(is_complete).select(*key_columns, feature_array(), "label")


def train_next_day_model(daily_examples: DataFrame, output: str) -> None:
    """Fit the default random forest on all examples and save it to <output>/model."""
    with temporarily(daily_examples) as train_df:
        Forecaster.fit(train_df, DAILY_FEATURES, "label", build_random_forest()).save(
            model_path(output)
        )


def run_tuning(daily_examples: DataFrame, output: str) -> DataFrame:
    """Cross-validate forest sizes, save the best model to <output>/model and return the metrics."""
    with freed_afterwards(daily_examples.sparkSession):
        metrics, best_model = tuning.tune_forest(daily_examples)
    best_model.save(model_path(output))
    return metrics


def run_next_hour_forecast(hourly_examples: DataFrame, output: str) -> DataFrame:
    """Fit and save the next-hour model, write its test metrics and return all predictions."""
    split_df = next_hour.split_by_date(hourly_examples)
    model = next_hour.fit_utilization_model(split_df)
    predictions = model.score(split_df)

    def save_metrics() -> None:
        metrics = next_hour.compare_with_baselines(predictions)
        write_json(metrics, f"{output}/next_hour_errors")

    save_model = partial(model.save, next_hour_model_path(output))
    run_in_parallel(split_df.sparkSession, [save_model, save_metrics])
    return predictions


def write_next_hour_forecasts(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    saved_model_path: str,
    output: str,
) -> DataFrame:
    """Overwrite the <output>/coming_hour snapshot with a saved model's forecasts."""
    spark = status.sparkSession
    with freed_afterwards(spark):
        features = examples.build_next_hour_features(status, info, weather)
        forecasts = Forecaster.load(saved_model_path).score(features)
        table = Snapshot(spark, f"{output}/coming_hour", forecasts.schema)
        table.replace(forecasts)
    return table.read()
