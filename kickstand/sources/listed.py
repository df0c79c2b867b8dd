"""A directory of Parquet files with a manifest that tracks which files are active.

Data files are immutable. An update writes new files and then replaces the manifest, so it is
atomic even if interrupted. The manifest also stores per-file metadata, so a job can find the
files it needs without listing directories. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.sources import files
from kickstand.sources.frames import create_empty_df
from kickstand.sources.table import Snapshot

PART_COLUMN = "part"


class FileManifest:
    """A manifest whose entries hold a `file`, its size in `bytes` and the `metadata_ddl` columns."""

    def __init__(self, spark: SparkSession, path: str, metadata_ddl: str):
        self.spark = spark
        self._data = f"{path}/data"
        self._list = Snapshot(
            spark, f"{path}/list", f"file string, bytes bigint, {metadata_ddl}"
        )
        self._own_folders: list[str] = []

    def entries(self) -> DataFrame:
        """Return the current manifest entries."""
        return self._list.read()

    def read(self, entries: DataFrame, schema: StructType | str) -> DataFrame:
        """Read the data files for the given entries, adding each row's source `file`."""
        paths = [f"{self._data}/{name}" for (name,) in entries.select("file").collect()]
        if not paths:
            return create_empty_df(self.spark, schema).withColumn("file", F.lit(""))
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select("*", _file_name("_metadata.file_path"))

    def write(self, df: DataFrame, metadata_aggs: Sequence[Column]) -> DataFrame:
        """Write new files partitioned by `PART_COLUMN` and return their entries with `metadata_aggs`."""
        self._own_folders.append(uuid.uuid4().hex)
        output_dir = f"{self._data}/{self._own_folders[-1]}"
        df.write.partitionBy(PART_COLUMN).parquet(output_dir, compression="zstd")
        written_df = self.spark.read.schema(df.schema).parquet(output_dir)
        file_size = F.col("_metadata.file_size").alias("bytes")
        return written_df.groupBy(_file_name("_metadata.file_path"), file_size).agg(
            *metadata_aggs
        )

    def commit(self, added: DataFrame, dropped: DataFrame | None = None) -> None:
        """Update the manifest. Dropped files are deleted only if this instance wrote them."""
        retained_df, files_to_delete = self.entries(), []
        if dropped is not None:
            retained_df = retained_df.join(dropped.select("file"), "file", "left_anti")
            is_owned = F.substring_index("file", "/", 1).isin(self._own_folders)
            files_to_delete = dropped.filter(is_owned).select("file").collect()
        self._list.replace(
            retained_df.unionByName(added, allowMissingColumns=True).hint("rebalance")
        )
        for (name,) in files_to_delete:
            fs, hadoop_path = files.resolve_filesystem(
                self.spark, f"{self._data}/{name}"
            )
            fs.delete(hadoop_path, False)

    def unlisted(self) -> DataFrame:
        """Return the `path` of each orphan file (dropped or never committed) for its owner to delete."""
        files.make_dirs(self.spark, self._data)
        files_df = self.spark.read.format("binaryFile").load(
            self._data, recursiveFileLookup=True
        )
        paths_df = files_df.select("path", _file_name("path"))
        return paths_df.join(self.entries(), "file", "left_anti").select("path")


def _file_name(path: str) -> Column:
    return F.substring_index(path, "/", -3).alias("file")
