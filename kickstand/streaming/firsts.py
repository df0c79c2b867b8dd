"""Streaming deduplication over the full history, without an unbounded state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.operators.lookup import LookupTable
from kickstand.sources.table import BATCH_ID_COLUMN, Snapshot, Table


class DeduplicatedTable:
    """A table partitioned by status_date and deduplicated on station and `time`.

    The table itself is the deduplication state, so duplicates are caught however late they arrive.
    Most rows only need comparing with their station's high-water mark: a later time is new, and an
    equal time is a duplicate, even if the station has resent it for weeks. Only earlier times are
    looked up in the table, and only in their own date partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        self.table = Table(spark, path, schema, "status_date")
        self._newest = Snapshot(
            spark, f"{path}.newest", "station_id string, newest bigint"
        )
        self._time = time

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that no earlier batch stored. Cache `df`, as it is read repeatedly."""
        time = F.col(self._time)
        high_water_mark = F.col("newest")
        latest_times = LookupTable(
            self._newest.before_batch(batch_id), "station_id", stored=True
        )
        joined = latest_times.join(df, "left", stored=True)
        new_rows = joined.filter(high_water_mark.isNull() | (time > high_water_mark))
        late_rows = joined.filter(time < high_water_mark)
        return new_rows.unionByName(self._not_stored(late_rows, batch_id)).select(
            *df.columns
        )

    def append(self, new_rows: DataFrame, batch_id: int) -> None:
        """Append the rows that `unseen` returned for this batch and update the high-water marks."""
        times = new_rows.select("station_id", F.col(self._time).alias("newest"))
        by_station = times.unionByName(self._newest.before_batch(batch_id)).groupBy(
            "station_id"
        )
        self._newest.replace_in_batch(
            by_station.agg(F.max("newest").alias("newest")), batch_id
        )
        self.table.append_batch(new_rows, batch_id)

    def _not_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Drop rows whose keys were stored by an earlier batch.

        A direct anti-join would shuffle entire date partitions for just a few late rows.
        """
        join_keys = ["station_id", self._time]
        existing = self.table.read_batches(touched_by=df).filter(
            F.col(BATCH_ID_COLUMN) < batch_id
        )
        duplicates = LookupTable(df.select(join_keys), *join_keys, stored=True).join(
            existing.select(join_keys), stored=True
        )
        return df.join(duplicates, join_keys, "left_anti")
