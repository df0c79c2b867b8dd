"""Helpers for running this package's functions in Spark tasks on size-bounded chunks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.arrays import lengths_to_bounds, find_run_bounds
from kickstand.sources import files
from kickstand.sources.scratch import create_scratch_dir

# Intermediate arrays are tens of times larger than the input text. This limits them to tens of MB.
CHUNK_BYTES = 2 * 2**20

_ROW_OVERHEAD_BYTES = 16
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark, "code")
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    fs, hadoop_path = files.resolve_filesystem(spark, zip_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def select_clean_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = F.make_valid_utf8(F.ifnull(F.col("text").cast("string"), F.lit("")))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for an average size of `partition_bytes`."""
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return total_bytes // partition_bytes + 1


def group_by_partition_id(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by a column of partition IDs below `num_partitions`, with one group per partition.

    Hash partitioning would assign several groups to some tasks.
    """
    keyed_df = df.withColumn(partition_col, F.col(partition_col).cast("int"))
    return keyed_df.repartitionById(num_partitions, partition_col).groupBy(
        partition_col
    )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at job completion instead of at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    Each batch is held both off-heap in the JVM and in the Python worker. Results are unaffected.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2**20))


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that exceed `size` bytes by at most one row.

    `by` names the column to measure, which holds either the content or its size in bytes.
    """
    for batch in batches:
        lengths = (
            batch[by]
            if pa.types.is_integer(batch[by].type)
            else pc.binary_length(batch[by])
        )
        lengths = lengths.fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds(lengths_to_bounds(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to `df` in size-bounded Arrow chunks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_batches(batches, by)), schema)
