"""Streaming scoring of incoming status messages with a saved forecast model."""

from pyspark.sql import DataFrame

from kickstand.feeds import grains
from kickstand.feeds.decode import decode_status
from kickstand.forecasting.examples import DailyFeatures
from kickstand.forecasting.model import Forecaster
from kickstand.sources.frames import cached
from kickstand.sources.table import Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

_SCORED_SCHEMA = (
    f"msg_offset bigint, station_id string, {DailyFeatures.SCHEMA}, prediction double"
)


def start_scoring(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    model_path: str,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Score each valid message with a saved model; `info` and `weather` are decoded tables."""
    model = Forecaster.load(model_path)
    features = DailyFeatures(info, weather)
    table = Table(status.sparkSession, f"{output}/scored_status", _SCORED_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.append_batch(model.score(features.add_to(batch_df)), batch_id)

    readings = grains.usable(decode_status(status, grains.REPORT_KEY))
    readings = readings.select("msg_offset", *grains.REPORT_KEY)
    query = start_foreach_batch(
        readings, score_batch, output, "scored_status", every, [table]
    )
    return StreamJob(table, [query])
