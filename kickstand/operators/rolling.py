"""Single-pass rolling aggregates over trailing time windows, regardless of series density."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions import clock

_AGGREGATES = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}


def with_rolling_stats(
    df: DataFrame, key_col: str, time_col: str, value_col: str, duration: int
) -> DataFrame:
    """Add the rolling count, mean, min and max per key over the window (time - duration, time].

    A sliding frame would recompute the whole window for every row. Instead, time is bucketed into
    blocks of length `duration`, so each window is a prefix (head) of the row's block plus a suffix
    (tail) of the previous block. Both are running aggregates, and no window partition holds more
    than two blocks of a key. Times must be integers and unique within a key.
    """
    is_replica = F.col("_carried")
    replicated_df = df.select(
        key_col, time_col, value_col, F.explode(F.lit([False, True])).alias("_carried")
    )
    bucketed_df = replicated_df.withColumns(
        {
            "_block": clock.floor_to_interval(time_col, duration)
            + is_replica.cast("int") * duration,
            # A replica exactly `duration` old sorts just before the current row, so the tail excludes it.
            "_place": 2 * F.pmod(time_col, F.lit(duration)) - is_replica.cast("int"),
        }
    )
    block_window = Window.partitionBy(key_col, "_block")
    frame = (Window.unboundedPreceding, Window.currentRow)
    for part, sort_order, is_included in (
        ("tail", F.desc("_place"), is_replica),
        ("head", F.asc("_place"), ~is_replica),
    ):
        running_window = block_window.orderBy(sort_order).rowsBetween(*frame)
        values = F.when(is_included, F.col(value_col))
        bucketed_df = bucketed_df.withColumns(
            {
                f"_{part}_{name}": agg_fn(values).over(running_window)
                for name, agg_fn in _AGGREGATES.items()
            }
        ).filter(~is_replica)
    count = F.col("_head_count") + F.col("_tail_count")
    total = F.ifnull("_head_sum", F.lit(0.0)) + F.ifnull("_tail_sum", F.lit(0.0))
    return bucketed_df.select(
        key_col,
        time_col,
        value_col,
        count.alias("trailing_count"),
        F.try_divide(total, count).alias("trailing_mean"),
        F.least("_head_min", "_tail_min").alias("trailing_min"),
        F.greatest("_head_max", "_tail_max").alias("trailing_max"),
    )
