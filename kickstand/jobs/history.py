"""Status history storage: ingestion from the archive and topic, file compaction and retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from kickstand.feeds import grains
from kickstand.feeds.decode import PARSE_FAULTS, decode_status
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN
from kickstand.operators.spreading import repartition_by_key_range
from kickstand.sources.frames import extend_schema
from kickstand.sources.listed import PART_COLUMN, FileManifest
from kickstand.sources.schemas import STATUS, struct
from kickstand.sources.scratch import temporarily
from kickstand.streaming.runner import StreamJob, start_foreach_batch

_ARCHIVE_LOAD_ID = -1
_READING_SCHEMA = extend_schema(
    STATUS.archive, struct(status_date=DateType(), from_topic=BooleanType())
)
_DAILY_SUMMARY_SCHEMA = (
    "station_id string, status_date date, readings bigint, min_bikes int, max_bikes int, "
    "bike_sum bigint, bike_count bigint"
)
_FILE_STATS_SCHEMA = (
    "is_summary boolean, status_date date, first_offset bigint, last_offset bigint, "
    "last_received timestamp, last_load bigint"
)


class StatusHistory:
    """Status messages partitioned by report date, plus daily summaries of expired messages.

    Each step is a single commit to the `files` manifest, so it is safe to interrupt and rerun.
    Replaced files are deleted if this instance wrote them. Files from earlier runs are only removed
    from the manifest; `files.unlisted()` returns these orphan files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.files = FileManifest(spark, f"{output}/status_history", _FILE_STATS_SCHEMA)

    def read(self, date_filter: Column | None = None) -> DataFrame:
        """Return the readings, optionally pruning files with a predicate on status_date."""
        return self._readings(
            self._entries(F.lit(True) if date_filter is None else date_filter)
        )

    def seed(self, archive: DataFrame) -> None:
        """Initialize the history from the archive, dropping duplicate rows.

        A single shuffle both co-locates duplicates and clusters each date into a few files.
        """
        cleaned_archive = archive.withColumn(
            "last_reported", clock.valid_epoch_or_null("last_reported")
        )
        if self.files.entries().isEmpty():
            deduplicated = repartition_by_key_range(
                grains.with_status_date(cleaned_archive), "status_date", "msg_offset"
            ).distinct()
            self._store(
                _to_storage_rows(deduplicated, _ARCHIVE_LOAD_ID), _ARCHIVE_LOAD_ID
            )

    def append(self, readings: DataFrame, load: int) -> None:
        """Append decoded rows under a load ID, unless that load or a later one is committed."""
        if self.files.entries().filter(F.col("last_load") >= load).isEmpty():
            self._store(
                _to_storage_rows(grains.with_status_date(readings), load).hint(
                    "rebalance", PART_COLUMN
                ),
                load,
            )

    def start_load(self, messages: DataFrame, every: str | None = None) -> StreamJob:
        """Start a stream that appends each parseable message once, resuming from its checkpoint.

        To deduplicate, a batch reads only the files that overlap its offset range (usually none).
        """
        query = start_foreach_batch(
            messages, self._load, self.output, "status_history", every
        )
        return StreamJob(self, [query])

    def merge_files(self, target_bytes: int = 128 * 2**20) -> None:
        """Compact files under half the target size to at most one per date. Others are not read."""
        threshold_bytes = target_bytes / 2
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("status_date").orderBy("file")
        )
        group_id = F.concat_ws(
            "-",
            _date_partition_value(),
            F.floor((cumulative_bytes - F.col("bytes")) / threshold_bytes),
        )
        while True:
            small_files = self._entries(F.col("bytes") < threshold_bytes).withColumn(
                PART_COLUMN, group_id
            )
            small_files = small_files.withColumn(
                "together", F.count("*").over(Window.partitionBy(PART_COLUMN))
            )
            with temporarily(
                small_files.filter(F.col("together") > 1)
            ) as files_to_compact:
                (load,) = files_to_compact.agg(F.max("last_load")).first()
                if load is None:
                    return
                # Safe to broadcast: one row per input file, like the scan's own file listing.
                file_groups = F.broadcast(files_to_compact.select("file", PART_COLUMN))
                readings = (
                    self.files.read(files_to_compact, _READING_SCHEMA)
                    .join(file_groups, "file")
                    .drop("file")
                )
                compacted_files = self.files.write(
                    readings.repartition(PART_COLUMN), _reading_file_stats(load)
                )
                self.files.commit(compacted_files, dropped=files_to_compact)

    def expire(self, retention_days: int = 7) -> None:
        """Replace dates over `retention_days` before the latest arrival with daily summaries.

        Late-arriving rows for an expired date get an additional summary at the next expiry. Rows
        without a timestamp are retained.
        """
        max_received = F.unix_seconds(F.max("last_received"))
        reference_time, load = (
            self.files.entries().agg(max_received, F.max("last_load")).first()
        )
        reference_time = F.lit(reference_time).cast("bigint")
        expired_files = self._entries(
            F.col("status_date")
            < F.date_sub(clock.utc_date(reference_time), retention_days)
        )
        if expired_files.isEmpty():
            return
        summaries = _summarize(self._readings(expired_files)).withColumn(
            PART_COLUMN, F.lit("summary")
        )
        file_stats = [
            F.lit(True).alias("is_summary"),
            F.timestamp_seconds(reference_time).alias("last_received"),
            F.lit(load).cast("bigint").alias("last_load"),
        ]
        self.files.commit(
            self.files.write(summaries, file_stats), dropped=expired_files
        )

    def station_days(self) -> DataFrame:
        """Aggregate retained and expired readings by station-day; `kept_rows` counts the former."""
        retained = _summarize(self.read()).withColumn("kept_rows", F.col("readings"))
        summaries = self.files.read(
            self.files.entries().filter("is_summary"), _DAILY_SUMMARY_SCHEMA
        )
        expired = summaries.drop("file").withColumn("kept_rows", F.lit(0))
        by_station_day = retained.unionByName(expired).groupBy(
            "station_id", "status_date"
        )
        return by_station_day.agg(
            F.sum("readings").alias("readings"),
            F.sum("kept_rows").alias("kept_rows"),
            F.min("min_bikes").alias("min_bikes"),
            F.max("max_bikes").alias("max_bikes"),
            F.try_divide(F.sum("bike_sum"), F.sum("bike_count")).alias("avg_bikes"),
        )

    def inventory(self) -> DataFrame:
        """Return per-date statistics, including counts of rows, rows from the topic and files."""
        daily_stats = self.read().groupBy(
            _date_partition_value().alias("status_day"), "status_date"
        )
        daily_stats = daily_stats.agg(
            F.count("*").alias("stored_rows"),
            F.count_if("from_topic").alias("added_rows"),
            F.count_distinct("station_id").alias("stations"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(BIKES_COLUMN).alias("total_bikes"),
        )
        files_by_date = self._entries(F.lit(True)).groupBy(
            _date_partition_value().alias("status_day")
        )
        return daily_stats.join(
            files_by_date.agg(F.count("*").alias("data_files")), "status_day"
        )

    def _load(self, messages: DataFrame, batch_id: int) -> None:
        min_offset, max_offset = messages.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        fault = F.col("fault")
        readings = decode_status(messages).filter(
            fault.isNull() | ~fault.isin(*PARSE_FAULTS)
        )
        overlaps_batch = (F.col("first_offset") <= max_offset) & (
            F.col("last_offset") >= min_offset
        )
        existing_offsets = self._readings(self._entries(overlaps_batch)).select(
            "msg_offset"
        )
        existing_offsets = existing_offsets.filter(
            F.col("msg_offset").between(min_offset, max_offset)
        )
        self.append(
            readings.join(existing_offsets, "msg_offset", "left_anti"), batch_id
        )

    def _store(self, df: DataFrame, load: int) -> None:
        self.files.commit(self.files.write(df, _reading_file_stats(load)))

    def _entries(self, condition: Column) -> DataFrame:
        return self.files.entries().filter(~F.col("is_summary") & condition)

    def _readings(self, entries: DataFrame) -> DataFrame:
        return self.files.read(entries, _READING_SCHEMA).drop("file")


def _date_partition_value() -> Column:
    return F.ifnull(F.col("status_date").cast("string"), F.lit("unknown"))


def _to_storage_rows(readings: DataFrame, load: int) -> DataFrame:
    df = readings.withColumn("from_topic", F.lit(load != _ARCHIVE_LOAD_ID))
    return df.select(*_READING_SCHEMA.names, _date_partition_value().alias(PART_COLUMN))


def _reading_file_stats(load: int) -> list[Column]:
    return [
        F.lit(False).alias("is_summary"),
        F.min("status_date").alias("status_date"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("received_at").alias("last_received"),
        F.lit(load).cast("bigint").alias("last_load"),
    ]


def _summarize(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", "status_date").agg(
        F.count("*").alias("readings"),
        F.min(BIKES_COLUMN).alias("min_bikes"),
        F.max(BIKES_COLUMN).alias("max_bikes"),
        F.sum(BIKES_COLUMN).alias("bike_sum"),
        F.count(BIKES_COLUMN).alias("bike_count"),
    )
