"""Streaming scoring with drift detection and model retraining, without restarting the job.

A forecast's label is the station's last utilization on the next date. Whenever arrival time moves
past a date, the serving model (the champion) is evaluated on all new labels. If it has drifted, a
challenger is trained on the earlier dates and promoted if it performs better on the latest one.
A late report updates its date's last reading for all later evaluation and training.
"""

import logging
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_status
from kickstand.forecasting.examples import (
    DAILY_FEATURES,
    DailyFeatures,
    with_next_period,
)
from kickstand.forecasting.model import (
    Forecaster,
    build_random_forest,
    has_all_features,
    training_set,
)
from kickstand.functions import clock
from kickstand.functions.measures import (
    BIKES_COLUMN,
    DOCKS_COLUMN,
    root_mean_squared_error,
)
from kickstand.sources.frames import cached, create_literal_df
from kickstand.sources.scratch import temporarily
from kickstand.sources.table import Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

_READING_SCHEMA = (
    f"msg_offset bigint, station_id string, last_reported bigint, {BIKES_COLUMN} int, {DOCKS_COLUMN} int, "
    f"{DailyFeatures.SCHEMA}, status_date date"
)
_FORECAST_SCHEMA = f"prediction double, model_version bigint, {_READING_SCHEMA}"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshPolicy:
    """Drift detection and retraining settings.

    A model has drifted once its live RMSE exceeds its RMSE at promotion by more than the relative
    `tolerance`. The challenger's sample weights halve every `half_life_days`, so that pre-drift
    data gradually loses influence.
    """

    tolerance: float = 0.05
    half_life_days: float = 3


@dataclass(frozen=True)
class ModelCheck:
    """One batch's evaluation of the serving model, and the starting state for the next batch.

    `action` is "waiting" (no new labels to evaluate), "healthy", "kept" (drifted, but no
    challenger did better) or "promoted". A model's version is the ID of the batch that promoted it.
    """

    action: str = "waiting"
    checked_through: date | None = None
    model_version: int | None = None
    expected_rmse: float | None = None
    outcomes: int = 0
    live_rmse: float | None = None
    champion_rmse: float | None = None
    challenger_rmse: float | None = None

    SCHEMA = (
        "action string, checked_through date, model_version bigint, expected_rmse double, "
        "outcomes bigint, live_rmse double, champion_rmse double, challenger_rmse double"
    )

    def carried_on(self) -> "ModelCheck":
        """Return a copy that keeps the model state and resets the per-batch results."""
        return ModelCheck(
            "waiting", self.checked_through, self.model_version, self.expected_rmse
        )


def model_checks(spark: SparkSession, output: str) -> Table:
    """Return the table where `start_refreshing_scoring` logs one `ModelCheck` per batch."""
    return Table(spark, f"{output}/model_checks", ModelCheck.SCHEMA)


def start_refreshing_scoring(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    output: str,
    every: str | None = None,
    policy: RefreshPolicy = RefreshPolicy(),
) -> StreamJob:
    """Score messages into <output>/forecasts with a model that is replaced when it drifts.

    The job starts without a model and trains one as soon as it can; messages are buffered until
    then and scored afterwards. The job's table is the log of model checks, one per batch.
    """
    manager = ModelManager(
        status.sparkSession, DailyFeatures(info, weather), output, policy
    )
    readings = grains.usable(decode_status(status, READING_FIELDS))
    readings = readings.select("msg_offset", "received_at", *READING_FIELDS)
    tables_to_compact = [manager.forecasts, manager.closings.table, manager.waiting]
    query = start_foreach_batch(
        readings, manager.process, output, "forecasts", every, tables_to_compact
    )
    return StreamJob(manager.checks, [query])


class LatestDailyReadings:
    """The latest reading per station and date, appended per batch and deduplicated on read."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(
            spark, f"{output}/forecast_closings", _READING_SCHEMA, "status_date"
        )

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch's latest reading per station and date, with its features."""
        self.table.append_batch(self._last_of_each_day(readings), batch_id)

    def read(
        self, start_date: date | None = None, end_date: date = date.max
    ) -> DataFrame:
        """Read an inclusive date range. With `start_date`, only its partitions are listed."""
        dates = None
        if start_date:
            date_column = F.explode(
                F.sequence(F.lit(start_date), F.lit(end_date))
            ).alias("status_date")
            dates = self.table.spark.range(1).select(date_column)
        return self._last_of_each_day(
            self.table.read(dates).filter(F.col("status_date") <= end_date)
        )

    def outcomes(self, after_date: date | None, end_date: date) -> DataFrame:
        """Return the labels in (`after_date`, `end_date`] with the previous day's features."""
        daily_readings = self.read(after_date, end_date)
        examples = with_next_period(
            daily_readings, "status_date", "status_date", "utilization_rate"
        )
        examples = examples.filter(
            F.col("next.status_date") == F.date_add("status_date", 1)
        ).select(
            "station_id",
            *DAILY_FEATURES,
            F.col("next.status_date").alias("label_date"),
            F.col("next.utilization_rate").alias("label"),
        )
        return examples.filter(has_all_features([*DAILY_FEATURES, "label"]))

    @staticmethod
    def _last_of_each_day(readings: DataFrame) -> DataFrame:
        return grains.station_days(readings, "msg_offset", *DAILY_FEATURES)


class ModelManager:
    """Scores batches and evaluates the model between them.

    A batch depends only on the previous check and on rows up to and including its own, so it can
    be reprocessed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        features: DailyFeatures,
        output: str,
        policy: RefreshPolicy,
    ):
        self.spark = spark
        self.features = features
        self.output = output
        self.policy = policy
        self.forecasts = Table(
            spark, f"{output}/forecasts", _FORECAST_SCHEMA, "status_date"
        )
        self.closings = LatestDailyReadings(spark, output)
        self.waiting = Table(spark, f"{output}/forecast_waiting", _READING_SCHEMA)
        self.checks = model_checks(spark, output)
        self._loaded = (None, Forecaster.untrained(DAILY_FEATURES))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score one batch with the serving model, and select the model for the next batch."""
        check = ModelCheck()
        if batch_id > 0:
            check = ModelCheck(
                *self.checks.read_batch(batch_id - 1).first()
            ).carried_on()
        serving_version = check.model_version
        with cached(batch_df):
            readings = self.features.add_to(batch_df)
            self.closings.add(readings, batch_id)
            if serving_version is None:
                self.waiting.append_batch(readings, batch_id)
            else:
                self._score(readings, serving_version, batch_id)
            arrival_date = clock.utc_date(F.unix_seconds(F.max("received_at")))
            (last_closed_date,) = batch_df.agg(F.date_sub(arrival_date, 1)).first()
        if last_closed_date and last_closed_date > (check.checked_through or date.min):
            with temporarily(
                self.closings.outcomes(check.checked_through, last_closed_date)
            ) as new_examples:
                check = self._assess(
                    replace(check, checked_through=last_closed_date),
                    new_examples,
                    batch_id,
                )
            log.info("Batch %d: %s", batch_id, check)
        if serving_version is None and check.model_version is not None:
            self._score(self.waiting.read(), check.model_version, batch_id)
        check_df = create_literal_df(self.spark, [astuple(check)], ModelCheck.SCHEMA)
        self.checks.append_batch(check_df, batch_id)

    def _score(self, readings: DataFrame, version: int, batch_id: int) -> None:
        scored_df = self._model(version).score(readings)
        scored_df = scored_df.withColumn("model_version", F.lit(version).cast("bigint"))
        self.forecasts.append_batch(scored_df, batch_id)

    def _assess(
        self, check: ModelCheck, new_examples: DataFrame, batch_id: int
    ) -> ModelCheck:
        champion = self._model(check.model_version)
        example_count, latest_date = new_examples.agg(
            F.count("*"), F.max("label_date")
        ).first()
        if not example_count:
            return check
        live_rmse = _rmse(champion, new_examples)
        check = replace(check, outcomes=example_count, live_rmse=live_rmse)
        if champion.is_trained and live_rmse <= check.expected_rmse * (
            1 + self.policy.tolerance
        ):
            return replace(check, action="healthy")

        # Neither model is trained on the latest date, so it is a fair holdout set for both.
        holdout_df = new_examples.filter(F.col("label_date") == latest_date)
        challenger = self._challenger(latest_date)
        if not challenger.is_trained:
            return check
        champion_rmse = _rmse(champion, holdout_df)
        challenger_rmse = _rmse(challenger, holdout_df)
        check = replace(
            check, champion_rmse=champion_rmse, challenger_rmse=challenger_rmse
        )
        if champion.is_trained and champion_rmse <= challenger_rmse:
            return replace(check, action="kept")
        challenger.save(self._model_path(batch_id))
        self._loaded = (batch_id, challenger)
        return replace(
            check,
            action="promoted",
            model_version=batch_id,
            expected_rmse=challenger_rmse,
        )

    def _challenger(self, holdout_date: date) -> Forecaster:
        age_days = F.date_diff(F.lit(holdout_date), "label_date")
        with temporarily(
            self.closings.outcomes(None, holdout_date).filter(age_days > 0)
        ) as examples:
            # Give the latest example weight 1, however old it is, so weights cannot all round to 0.
            (min_age_days,) = examples.agg(F.min(age_days)).first()
            weight = F.pow(0.5, (age_days - min_age_days) / self.policy.half_life_days)
            with training_set(examples, DAILY_FEATURES, "label", weight) as training:
                return training.fit(build_random_forest())

    def _model(self, version: int | None) -> Forecaster:
        if version != self._loaded[0]:
            self._loaded = (version, Forecaster.load(self._model_path(version)))
        return self._loaded[1]

    def _model_path(self, version: int) -> str:
        return f"{self.output}/models/{version}"


def _rmse(model: Forecaster, examples: DataFrame) -> float | None:
    if not model.is_trained:
        return None
    error = F.col("prediction") - F.col("label")
    return model.score(examples).agg(root_mean_squared_error(error)).first()[0]
