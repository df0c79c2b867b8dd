"""Streaming joins of status messages with station metadata and weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_status, decode_weather
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN, utilization
from kickstand.operators.latest import earliest
from kickstand.operators.lookup import LookupTable
from kickstand.sources.frames import cached
from kickstand.sources.table import BATCH_ID_COLUMN, Snapshot, Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch

OBSERVATION_SECONDS = 900

_ENRICHED_SCHEMA = (
    "msg_offset bigint, station_id string, last_reported bigint, station_name string, "
    "capacity int, utilization_rate double, temperature double, wind_speed double, "
    "cloudiness double"
)
_READING_SCHEMA = "station_id string, last_reported bigint, num_bikes_available int"
_OBSERVATION_SCHEMA = "temperature float, wind_speed float, cloudiness int"


def start_enrichment(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Enrich each status message with station metadata and daily average weather.

    `info` and `weather` are decoded tables, aggregated once at startup. The joins run per
    micro-batch, so a station that skews one batch is salted in that batch.
    """
    stations = grains.directory(info, "name", "capacity").withColumnRenamed(
        "name", "station_name"
    )
    station_lookup = LookupTable(stations, "station_id")
    weather_lookup = LookupTable(grains.aggregate_daily_weather(weather), "status_date")
    table = Table(status.sparkSession, f"{output}/enriched_status", _ENRICHED_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            table.append_batch(
                weather_lookup.join(station_lookup.join(batch)), batch_id
            )

    readings = grains.usable(decode_status(status, READING_FIELDS)).select(
        "msg_offset",
        *grains.REPORT_KEY,
        "status_date",
        utilization().alias("utilization_rate"),
    )
    query = start_foreach_batch(
        readings, process_batch, output, "enriched_status", every, [table]
    )
    return StreamJob(table, [query])


def start_weather_join(
    status: DataFrame,
    weather: DataFrame,
    output: str,
    every: str | None = None,
    zone: str = "UTC",
) -> StreamJob:
    """Join two streams, matching each reading to observations from the preceding 15 minutes."""
    readings = grains.usable(decode_status(status, [*grains.REPORT_KEY, BIKES_COLUMN]))
    polls = grains.parse_weather_times(decode_weather(weather, zone))
    combined = readings.select(
        "msg_offset", *grains.REPORT_KEY, BIKES_COLUMN, "status_date"
    ).unionByName(
        polls.select("msg_offset", "observed", *grains.WEATHER_COLUMNS),
        allowMissingColumns=True,
    )
    join = _WeatherJoin(status.sparkSession, output)
    tables_to_compact = [join.pairs, join.readings]
    query = start_foreach_batch(
        combined, join.add, output, "status_weather", every, tables_to_compact
    )
    return StreamJob(join.pairs, [query])


class _WeatherJoin:
    """Stream-stream join state. A match is emitted in the batch where its second side arrives.

    Either side can be arbitrarily late, so no watermark could safely evict a reading. Readings are
    stored as date-partitioned Parquet, which scales far beyond a state store, and a new
    observation reads only the matching date partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.pairs = Table(
            spark,
            f"{output}/status_weather",
            f"msg_offset bigint, weather_time timestamp, {_READING_SCHEMA}, {_OBSERVATION_SCHEMA}",
        )
        self.readings = Table(
            spark,
            f"{output}/join_readings",
            f"msg_offset bigint, {_READING_SCHEMA}, status_date date",
            "status_date",
        )
        self._observations = Snapshot(
            spark,
            f"{output}/join_observations",
            f"observed bigint, came_in bigint, {_OBSERVATION_SCHEMA}",
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of readings and weather polls."""
        is_poll = F.col("observed").isNotNull()
        is_new = F.col("came_in") == batch_id
        with cached(batch):
            observations = self._observe(batch.filter(is_poll), batch_id)
            new_readings = batch.filter(~is_poll).drop(
                "observed", *grains.WEATHER_COLUMNS
            )
            status_date = clock.utc_date("quarter").alias("status_date")
            buffered = self.readings.read_batches(
                observations.rows.filter(is_new).select(status_date)
            )
            buffered = buffered.filter(F.col(BATCH_ID_COLUMN) < batch_id).drop(
                BATCH_ID_COLUMN
            )
            late_matches = _join_observations(buffered, observations).filter(is_new)
            self.pairs.append_batch(
                _join_observations(new_readings, observations).unionByName(
                    late_matches
                ),
                batch_id,
            )
            self.readings.append_batch(new_readings, batch_id)

    def _observe(self, polls: DataFrame, batch_id: int) -> LookupTable:
        """Store the first poll per observation time and return a lookup keyed by 15-minute bucket.

        Each observation appears in every bucket that its validity window overlaps.
        """
        polls = polls.withColumn("came_in", F.lit(batch_id).cast("bigint"))
        existing = self._observations.before_batch(batch_id)
        deduplicated = earliest(
            polls.unionByName(existing, allowMissingColumns=True),
            ["observed"],
            ["came_in", "msg_offset"],
            ["came_in", *grains.WEATHER_COLUMNS],
        )
        self._observations.replace_in_batch(deduplicated, batch_id)
        bounds = (F.col("observed"), F.col("observed") + OBSERVATION_SECONDS - 1)
        buckets = F.array(
            *(clock.floor_to_interval(bound, OBSERVATION_SECONDS) for bound in bounds)
        )
        bucket = F.explode(F.array_distinct(buckets))
        bucketed = self._observations.read().withColumn("quarter", bucket)
        return LookupTable(bucketed, "quarter", stored=True)


def _join_observations(readings: DataFrame, observations: LookupTable) -> DataFrame:
    readings = readings.withColumn(
        "quarter", clock.floor_to_interval("last_reported", OBSERVATION_SECONDS)
    )
    in_window = (F.col("last_reported") - F.col("observed")).between(
        0, OBSERVATION_SECONDS - 1
    )
    joined = observations.join(readings, where=in_window, stored=True)
    return joined.withColumn("weather_time", F.timestamp_seconds("observed"))
