"""Plain Parquet tables with writes that are safe to retry after a failure.

`Table` suits growing data: it supports batch appends and partition overwrites. `Snapshot` suits
data that is fully overwritten, such as one row per station. Both assume a single writer.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kickstand.sources import files
from kickstand.sources.frames import as_schema, cached, extend_schema, create_empty_df

BATCH_ID_COLUMN = "batch_id"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CURRENT_SLOT_FLAG = "_current"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by a date or a number."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet.

        With `touched_by`, list and read only the partitions whose values occur in that DataFrame.
        """
        return self._scan(as_schema(self.schema), touched_by)

    def read_batches(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Like `read`, but include the batch_id column written by `append_batch`."""
        return self._scan(
            extend_schema(self.schema, f"{BATCH_ID_COLUMN} bigint"), touched_by
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch of an unpartitioned table without listing the other batches."""
        return self._batch(batch_id).read()

    def replace(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table.

        Set `gathered` to skip the rebalance when each task already holds few table partitions.
        """
        df = (
            df.select(*as_schema(self.schema).names) if gathered else self._gathered(df)
        )
        self._write(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._write(self._gathered(df), "dynamic")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: writing the same batch again overwrites it."""
        if self.partition_by:
            self._write(
                self._gathered(df).withColumn(BATCH_ID_COLUMN, F.lit(batch_id)),
                "dynamic",
                BATCH_ID_COLUMN,
            )
        else:
            self._batch(batch_id).replace(df)

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def upsert(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge(existing, changes)`.

        The merged rows are staged next to the table, then copied in while a flag is set. An
        interrupted copy loses no data, because the next upsert completes it first. `merge` must
        be idempotent: applying the same changes twice must give the same result.
        """
        if files.is_flag_set(self.spark, self._copying_flag):
            self._copy_staged()
        with cached(changes):
            self._staged.replace(merge(self.read(touched_by=changes), changes))
        files.set_flag(self.spark, self._copying_flag, True)
        self._copy_staged()

    def _batch(self, batch_id: int) -> "Table":
        return replace(self, path=f"{self.path}/{BATCH_ID_COLUMN}={batch_id}")

    @property
    def _staged(self) -> "Table":
        return replace(self, path=f"{self.path}.staged")

    @property
    def _copying_flag(self) -> str:
        return f"{self.path}.copying"

    def _copy_staged(self) -> None:
        self._write(self._staged.read(), "dynamic")
        files.set_flag(self.spark, self._copying_flag, False)

    def _scan(self, schema: StructType, touched_by: DataFrame | None) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        paths = [self.path]
        if self.partition_by and touched_by is not None:
            reader = reader.option("basePath", self.path)
            paths = self._folders_of(touched_by)
        if not paths:
            return create_empty_df(self.spark, schema)
        return reader.parquet(*paths).select(*schema.names)

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the existing partition paths for `df`, collecting only the directory names."""
        value = F.ifnull(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        dir_names = df.select(
            F.concat(F.lit(f"{self.partition_by}="), value).alias("name")
        )
        existing = dir_names.filter(
            F.col("name").isin(files.list_dir(self.spark, self.path))
        )
        return [f"{self.path}/{name}" for (name,) in existing.distinct().collect()]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by partition column to avoid small files."""
        df = df.select(*as_schema(self.schema).names)
        # Only AQE splits a large partition after the shuffle; without it one task would get it all.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if self.partition_by and aqe_enabled:
            return df.hint("rebalance", self.partition_by)
        return df

    def _write(
        self, df: DataFrame, overwrite_mode: str, *subpartition_cols: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by, *subpartition_cols)
        writer.parquet(self.path)


@dataclass(frozen=True)
class Snapshot:
    """A table that is fully overwritten while its previous version stays readable.

    Writes alternate between two directories (slots). A new version is written to the inactive slot
    and committed by flipping a flag, so it can be derived from the previous version, and an
    interrupted write leaves the previous version current.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none yet."""
        return Table(
            self.spark, get_current_version_path(self.spark, self.path), self.schema
        ).read()

    def replace(self, df: DataFrame) -> None:
        """Write `df` as the new current version."""
        self._publish(df, _get_current_slot(self.spark, self.path) + 1)

    def before_batch(self, batch_id: int) -> DataFrame:
        """Read the version written by the previous micro-batch, even if this batch is a retry."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return self._slot(batch_id).read()

    def replace_in_batch(self, df: DataFrame, batch_id: int) -> None:
        """Like `replace`, but for streams. Must be called in every micro-batch."""
        self._publish(df, batch_id + 1)

    def _publish(self, df: DataFrame, version: int) -> None:
        if _get_current_slot(self.spark, self.path) == version % 2:
            # A retried batch overwrites its own version, so roll readers back to the previous one.
            self._point_to(version - 1)
        self._slot(version).replace(df)
        self._point_to(version)

    def _point_to(self, version: int) -> None:
        files.set_flag(
            self.spark, f"{self.path}/{_CURRENT_SLOT_FLAG}", version % 2 == 1
        )

    def _slot(self, version: int) -> Table:
        return Table(self.spark, f"{self.path}/{version % 2}", self.schema)


def get_current_version_path(spark: SparkSession, snapshot_path: str) -> str:
    """Return the Parquet directory that holds the current version of a `Snapshot`."""
    return f"{snapshot_path}/{_get_current_slot(spark, snapshot_path)}"


def _get_current_slot(spark: SparkSession, snapshot_path: str) -> int:
    return int(files.is_flag_set(spark, f"{snapshot_path}/{_CURRENT_SLOT_FLAG}"))
