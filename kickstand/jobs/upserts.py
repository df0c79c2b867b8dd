"""Tables that are seeded from an archive and updated by upserting new messages.

Tables that grow over time rewrite only the affected date partitions. Upserts are idempotent and
order-independent, so messages can be replayed after a restart or by mistake. Reseeding is a no-op.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import READING_FIELDS, decode_info, decode_status
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN
from kickstand.operators.latest import get_latest_records
from kickstand.operators.lookup import LookupTable
from kickstand.operators.spreading import (
    should_repartition_first,
    repartition_by_key_range,
)
from kickstand.sources.files import run_once
from kickstand.sources.scratch import temporarily
from kickstand.sources.table import Snapshot, Table
from kickstand.streaming.runner import StreamJob, start_foreach_batch


class UpsertedTable(ABC):
    """Base class for tables maintained by upsert, each stored at <output>/<name>."""

    name: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.path = f"{output}/{self.name}"

    def seed(self, archive: DataFrame) -> None:
        """Initialize the table from its feed's archive."""
        run_once(self.spark, f"{self.path}.seeded", lambda: self._fill(archive))

    def follow(self, messages: DataFrame, every: str | None = None) -> StreamJob:
        """Start a stream that upserts raw messages, resuming from its checkpoint."""
        return StreamJob(
            self,
            [start_foreach_batch(messages, self._take, self.output, self.name, every)],
        )

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        self.apply(self.decode(messages))

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode raw messages into the fields that `apply` needs."""

    @abstractmethod
    def apply(self, decoded: DataFrame) -> None:
        """Upsert decoded messages."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def _fill(self, archive: DataFrame) -> None:
        """Overwrite the table with rows derived from the archive."""


class ReportTable(UpsertedTable):
    """One row per station report, with corrections applied and duplicates dropped.

    `outcome` records how the row relates to the archive: kept, replaced or inserted.

    Streaming uses merge-on-read: each batch writes only its own reports to `recent`. Every
    `fold_every` batches, these are compacted into the affected date partitions, and later batches
    reuse their directories. The merge is idempotent, so compacted batches need no tracking.
    Do not change `fold_every` for the lifetime of the stream's checkpoint.
    """

    name = "status_reports"
    _VALUES = ("msg_offset", BIKES_COLUMN, DOCKS_COLUMN, "is_renting")
    _SCHEMA = (
        "station_id string, last_reported bigint, msg_offset bigint, num_bikes_available int, "
        "num_docks_available int, is_renting int, outcome string, status_date date"
    )

    def __init__(self, spark: SparkSession, output: str, fold_every: int = 120):
        super().__init__(spark, output)
        self.table = Table(spark, self.path, self._SCHEMA, "status_date")
        self.recent = Table(spark, f"{self.path}_recent", self._SCHEMA)
        self._fold_every = fold_every

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_status(messages, [*READING_FIELDS, "is_renting"])

    def apply(self, decoded: DataFrame) -> None:
        self.table.upsert(self._reports(decoded, "inserted"), self._merge)

    def read(self) -> DataFrame:
        # Dates have low cardinality, so broadcast them to avoid shuffling unaffected partitions.
        affected_dates = self.recent.read().select("status_date").distinct()
        unaffected = self.table.read().join(
            F.broadcast(affected_dates), "status_date", "left_anti"
        )
        merge_candidates, unmatched = self._split_by_recent(
            self.table.read(touched_by=affected_dates)
        )
        merged = self._merge(merge_candidates, self._recent_reports())
        return merged.unionByName(unmatched).unionByName(unaffected).drop("status_date")

    def _split_by_recent(self, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those a recent report may replace and those with no match.

        A few late reports can affect nearly every date partition. If their key hashes are small
        enough to broadcast, the unmatched rows in those partitions skip the merge.
        """
        key_hash = F.xxhash64(*grains.REPORT_KEY)
        existing_dates = F.broadcast(existing.select("status_date").distinct())
        late_reports = self.recent.read().join(
            existing_dates, "status_date", "left_semi"
        )
        hash_lookup = LookupTable(
            late_reports.select(key_hash.alias("key_hash")).distinct(),
            "key_hash",
            stored=True,
        )
        if not hash_lookup.is_broadcast:
            return existing, existing.limit(0)
        recent_hashes = F.broadcast(hash_lookup.rows)
        join_condition = key_hash == F.col("key_hash")
        return existing.join(recent_hashes, join_condition, "left_semi"), existing.join(
            recent_hashes, join_condition, "left_anti"
        )

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        reports = self._reports(self.decode(messages), "inserted")
        self.recent.append_batch(reports, batch_id % self._fold_every)
        if (batch_id + 1) % self._fold_every == 0:
            self.table.upsert(self._recent_reports(), self._merge)

    def _recent_reports(self) -> DataFrame:
        return self._reports(self.recent.read(), "inserted")

    def _fill(self, archive: DataFrame) -> None:
        df = grains.usable(archive).select(*grains.REPORT_KEY, *self._VALUES)
        should_repartition = should_repartition_first(df, *grains.REPORT_KEY)
        if should_repartition:
            # Range partitioning by time co-locates both a report's messages and a date's reports.
            df = repartition_by_key_range(df, "last_reported", "station_id")
        self.table.replace(
            self._reports(df, "kept", placed=True), gathered=should_repartition
        )

    def _reports(
        self, status: DataFrame, outcome: str, placed: bool = False
    ) -> DataFrame:
        reports = grains.with_status_date(
            grains.reports(status, *self._VALUES, placed=placed)
        )
        return reports.withColumn("outcome", F.lit(outcome))

    def _merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        joined = existing.alias("old").join(
            changes.alias("new"), grains.REPORT_KEY, "full"
        )
        is_new = F.col("old.outcome").isNull()
        is_unaffected = F.col("new.outcome").isNull()
        from_archive = F.col("old.outcome") == "kept"
        has_higher_offset = F.col("new.msg_offset") > F.col("old.msg_offset")
        should_apply_change = ~is_unaffected & (
            is_new | from_archive | has_higher_offset
        )
        outcome = F.when(from_archive & ~is_unaffected, "replaced")
        merged_columns = [
            F.when(should_apply_change, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
            for name in (*self._VALUES, "status_date")
        ]
        return joined.select(
            *grains.REPORT_KEY,
            *merged_columns,
            F.coalesce(outcome, "old.outcome", "new.outcome").alias("outcome"),
        )


class StationDirectory(UpsertedTable):
    """The current description of each station.

    `outcome` compares it with the archived version: unchanged, updated or inserted. The table is
    unpartitioned because every poll lists every station, so an upsert could not prune partitions.
    """

    name = "station_directory"
    _VALUES = ("msg_offset", *grains.DESCRIPTION_COLUMNS)
    _SCHEMA = (
        "station_id string, msg_offset bigint, name string, lat float, lon float, capacity int, "
        "from_topic boolean, archived struct<name: string, lat: float, lon: float, capacity: int>"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Snapshot(spark, self.path, self._SCHEMA)

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_info(messages)

    def apply(self, decoded: DataFrame) -> None:
        changes = grains.directory(decoded, *self._VALUES).withColumn(
            "from_topic", F.lit(True)
        )
        self.table.replace(self._merge(self.table.read(), changes))

    def read(self) -> DataFrame:
        outcome = (
            F.when(F.col("archived").isNull(), "inserted")
            .when(
                F.col("archived") == F.struct(*grains.DESCRIPTION_COLUMNS), "unchanged"
            )
            .otherwise("updated")
        )
        return self.table.read().select(
            "station_id", *self._VALUES, outcome.alias("outcome")
        )

    def _fill(self, archive: DataFrame) -> None:
        tracking_columns = {
            "from_topic": F.lit(False),
            "archived": F.struct(*grains.DESCRIPTION_COLUMNS),
        }
        self.table.replace(
            grains.directory(archive, *self._VALUES).withColumns(tracking_columns)
        )

    def _merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        combined = existing.unionByName(changes, allowMissingColumns=True)
        archived = F.max("archived").alias("archived")
        order_by = ["from_topic", "msg_offset"]
        return get_latest_records(
            combined, ["station_id"], order_by, [*order_by, *self._VALUES], archived
        )


class DailyUtilization(UpsertedTable):
    """A daily utilization summary that late-arriving messages can correct.

    The underlying station-day rows are also stored, so a refresh never rereads earlier messages.
    """

    name = "daily_utilization"
    _ORDER = ("last_reported", "from_topic", "msg_offset")
    _DAYS = (
        "station_id string, last_reported bigint, from_topic boolean, msg_offset bigint, "
        "utilization_rate double, touched boolean, status_date date"
    )
    _SUMMARY = (
        "status_date date, stations bigint, avg_utilization double, max_utilization double, "
        "min_utilization double, stddev_utilization double, refreshed boolean"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.days = Table(spark, f"{self.path}_days", self._DAYS, "status_date")
        self.table = Table(spark, self.path, self._SUMMARY, "status_date")

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_status(messages, READING_FIELDS)

    def apply(self, decoded: DataFrame) -> None:
        with temporarily(self._station_days(decoded, from_topic=True)) as changes:
            self.days.upsert(changes, self._merge)
            self.table.replace_partitions(
                self._summarize(self.days.read(touched_by=changes))
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _fill(self, archive: DataFrame) -> None:
        self.days.replace(self._station_days(archive, from_topic=False))
        self.table.replace(self._summarize(self.days.read()))

    @staticmethod
    def _station_days(status: DataFrame, from_topic: bool) -> DataFrame:
        station_days = grains.station_days(status, "msg_offset").drop(
            BIKES_COLUMN, DOCKS_COLUMN
        )
        return station_days.withColumns(
            {"from_topic": F.lit(from_topic), "touched": F.lit(from_topic)}
        )

    def _merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return get_latest_records(
            existing.unionByName(changes),
            ["station_id", "status_date"],
            self._ORDER,
            [*self._ORDER, "utilization_rate"],
            F.bool_or("touched").alias("touched"),
        )

    @staticmethod
    def _summarize(station_days: DataFrame) -> DataFrame:
        return station_days.groupBy("status_date").agg(
            F.count("*").alias("stations"),
            F.avg("utilization_rate").alias("avg_utilization"),
            F.max("utilization_rate").alias("max_utilization"),
            F.min("utilization_rate").alias("min_utilization"),
            F.stddev_samp("utilization_rate").alias("stddev_utilization"),
            F.bool_or("touched").alias("refreshed"),
        )
