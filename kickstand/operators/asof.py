"""As-of joins that match each fact to the value in effect at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions import clock
from kickstand.operators.lookup import LookupTable
from kickstand.operators.timeline import Timeline


def asof_join_series(
    facts_df: DataFrame,
    time_col: str,
    series_df: DataFrame,
    valid_from_col: str,
    max_age: int,
) -> DataFrame:
    """Left-join each fact to the latest row of a shared time series that is at most `max_age` older.

    The series must be unique on `valid_from_col`. It is converted to disjoint validity intervals
    within time buckets, which allows an equi-join on the bucket and avoids sorting the facts.
    """
    bucket_width = max_age + 1
    start_bucket = clock.floor_to_interval(valid_from_col, bucket_width)
    intervals_df = series_df.withColumn(
        "bucket", F.explode(F.array(start_bucket, start_bucket + bucket_width))
    )
    next_valid_from = F.lead(valid_from_col).over(
        Window.partitionBy("bucket").orderBy(valid_from_col)
    )
    intervals_df = intervals_df.withColumn(
        "_until", F.least(next_valid_from, F.col(valid_from_col) + bucket_width)
    )
    in_interval = (F.col(time_col) >= F.col(valid_from_col)) & (
        F.col(time_col) < F.col("_until")
    )
    bucketed_df = facts_df.withColumn(
        "bucket", clock.floor_to_interval(time_col, bucket_width)
    )
    return (
        LookupTable(intervals_df, "bucket")
        .join(bucketed_df, "left", in_interval)
        .drop("bucket", "_until")
    )


def asof_join_by_key(
    facts_df: DataFrame,
    time_col: str,
    changes_df: DataFrame,
    valid_from_col: str,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col`, even if null, from the key's latest change at or before each fact's time.

    Both inputs must be unique on key and time in epoch seconds. They are unioned into one timeline
    per key, partitioned by date, which avoids a many-to-many join on hot keys.
    """
    # Even and odd sort keys order a change just before a fact with the same timestamp.
    change_events_df = changes_df.select(
        key_col,
        (2 * F.col(valid_from_col)).alias("_order"),
        clock.utc_date(valid_from_col).alias("_slice"),
        F.struct(valid_from_col, value_col).alias("_change"),
    )
    fact_events_df = facts_df.withColumns(
        {"_order": 2 * F.col(time_col) + 1, "_slice": clock.utc_date(time_col)}
    )
    events_df = fact_events_df.unionByName(change_events_df, allowMissingColumns=True)
    slices_df = (
        fact_events_df.select(key_col, "_slice")
        .distinct()
        .unionByName(change_events_df, allowMissingColumns=True)
    )
    timeline = Timeline(key_col, "_order", "_slice")
    forward_filled_df = timeline.with_running(
        events_df, "_known", "max", "_change", slices_df
    )
    enriched_df = forward_filled_df.filter(F.col("_change").isNull())
    return enriched_df.select(
        *facts_df.columns, F.col("_known")[value_col].alias(value_col)
    )
