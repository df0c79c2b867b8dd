"""Exact quantiles computed from a histogram, so no task has to hold all rows of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, key_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct value, to aggregate by key with `percentile` or `median`.

    `frequency` is the row count for each value. Nulls are counted but not ranked. Only distinct
    values are sorted, which suits low-cardinality data such as counts, ratios of counts and
    whole seconds.
    """
    counts_df = df.groupBy(*key_cols, value_col).agg(
        F.count("*").alias("frequency"), *aggregates
    )
    return rank_histogram(counts_df, key_cols, value_col)


def rank_histogram(
    counts_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the rank columns of `build_histogram` to distinct values that already have a `frequency`."""
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("frequency")))
    value_window = Window.partitionBy(*key_cols).orderBy(value_col)
    frame_start = Window.unboundedPreceding
    return counts_df.withColumns(
        {
            "_rank": non_null_count.over(
                value_window.rowsBetween(frame_start, Window.currentRow)
            ),
            "_ranks": non_null_count.over(
                value_window.rowsBetween(frame_start, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least `percent`% of rows at or below it (nearest rank)."""
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_ranks") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values when the row count is even."""
    upper_median = F.min(F.when(F.col("_rank") * 2 > F.col("_ranks"), F.col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2
