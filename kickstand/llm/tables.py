"""Readers for corpus tables, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources import files

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """documents.parquet: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, f"{data_dir}/documents.parquet", "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """pages.parquet: `page_id`, `url` and `html`."""
    return _read(spark, f"{data_dir}/pages.parquet", "page_id")


def _read(spark: SparkSession, path: str, partition_key: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file to use all cores.

    The shuffle is worthwhile because processing text costs far more than reading it.
    """
    df = spark.read.parquet(path)
    fs, hadoop_path = files.resolve_filesystem(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return df
