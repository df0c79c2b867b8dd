"""Exponential smoothing implemented with window sums."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Chosen so that scaling by its inverse cannot overflow a double, while its square underflows to 0.
_BLOCK_DECAY = 1e-200


def with_exponential_smoothing(
    df: DataFrame, key_col: str, order_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add `smoothed`, defined per key as s[0] = x[0] and s[t] = alpha * x[t] + (1 - alpha) * s[t-1].

    The recurrence equals a running sum of values scaled by increasing powers of 1 / (1 - alpha).
    These would overflow on a long series, so the exponent resets in each block and the previous
    block's final level is carried forward. Each key is sorted in a single task, so use this on
    fixed-interval series, such as hourly data, where keys cannot be skewed.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}.")
    decay = F.lit(1 - alpha)
    rows_per_block = math.ceil(math.log(_BLOCK_DECAY) / math.log1p(-alpha))
    key_window = Window.partitionBy(key_col).orderBy(order_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(key_col, "_block").orderBy(order_col)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    index = F.col("_index")
    offset = index % rows_per_block
    weighted_value = F.when(index == 0, 1.0).otherwise(alpha) * F.col(value_col)
    df = df.withColumn("_index", F.row_number().over(key_window) - 1)
    df = df.withColumn("_block", index - offset)
    local_level = F.sum(weighted_value / F.pow(decay, offset)).over(
        block_window
    ) * F.pow(decay, offset)
    df = df.withColumn("_own", local_level)

    # Two carry-forward passes are enough, as the weights of older blocks underflow to 0.
    df = df.withColumn("smoothed", F.col("_own"))
    for _ in range(2):
        block_end_level = F.when(offset == rows_per_block - 1, F.col("smoothed"))
        previous_level = F.ifnull(
            F.last(block_end_level, ignorenulls=True).over(preceding_window), F.lit(0.0)
        )
        df = df.withColumn(
            "smoothed", F.col("_own") + previous_level * F.pow(decay, offset + 1)
        )
    return df.drop("_index", "_block", "_own")
