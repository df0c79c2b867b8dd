"""Repartitioning that scales the task count with input size to keep the data per task constant.

Status rows are over ten times larger in memory than on disk. A default-sized Spark partition
therefore holds millions of them and spills on any sort or high-cardinality aggregation.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.draws import SEED
from kickstand.sources import files

# Session config key and default for the target input file bytes per task.
TASK_INPUT_BYTES_CONF = "spark.kickstand.taskInputBytes"
_DEFAULT_TASK_INPUT_BYTES = 8 * 2**20

_FILE_SAMPLE_SIZE = 64
_MAX_TASKS = 100_000

# A hot key exceeds the per-task average by the skew factor, with enough sampled rows to rule out noise.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SKEW_FACTOR = 3
_HOT_KEY_MIN_SAMPLED_ROWS = 20


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition by key. Aggregations, windows and joins that include it need no further shuffle."""
    num_tasks = _estimate_num_tasks(df)
    return (
        df.repartition(num_tasks, *key_cols) if num_tasks else df.repartition(*key_cols)
    )


def repartition_by_key_range(df: DataFrame, *key_cols: str) -> DataFrame:
    """Range-partition by key, sized like `spread`. Sampling the boundaries costs an extra scan."""
    num_tasks = _estimate_num_tasks(df)
    return (
        df.repartitionByRange(num_tasks, *key_cols)
        if num_tasks
        else df.repartitionByRange(*key_cols)
    )


def repartition_for_aggregation(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition, if beneficial, before an aggregation with nearly as many groups as rows."""
    return spread(df, *key_cols) if should_repartition_first(df, *key_cols) else df


def should_repartition_first(df: DataFrame, *key_cols: str) -> bool:
    """Return whether the input to a high-cardinality aggregation is large and has no hot key.

    Map-side partial aggregation barely reduces such input and fills the memory of the scan
    tasks. It only helps when a key has many rows.
    """
    num_tasks = _estimate_num_tasks(df)
    return num_tasks is not None and not _has_hot_key(df, key_cols, num_tasks)


def _has_hot_key(df: DataFrame, key_cols: tuple[str, ...], num_tasks: int) -> bool:
    counts_df = (
        df.select(*key_cols).sample(_SAMPLE_FRACTION, SEED).groupBy(*key_cols).count()
    )
    max_count, total = counts_df.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and max_count > max(
        _HOT_KEY_SKEW_FACTOR * total / num_tasks, _HOT_KEY_MIN_SAMPLED_ROWS
    )


def _estimate_num_tasks(df: DataFrame) -> int | None:
    """Estimate the task count from input file sizes; None if there are no files or one task suffices.

    With many files, the total size is extrapolated from an evenly spaced sample.
    """
    spark = df.sparkSession
    paths = [] if df.isStreaming else sorted(df.inputFiles())
    if not paths:
        return None
    sampled_paths = paths[:: math.ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    input_bytes = (
        sum(files.size(spark, unquote(path)) for path in sampled_paths)
        * len(paths)
        / len(sampled_paths)
    )
    num_tasks = math.ceil(
        input_bytes
        / int(spark.conf.get(TASK_INPUT_BYTES_CONF, str(_DEFAULT_TASK_INPUT_BYTES)))
    )
    if num_tasks <= 1:
        return None
    return min(max(num_tasks, spark.sparkContext.defaultParallelism), _MAX_TASKS)
