"""Selective salting for skewed joins: only hot keys are distributed across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from kickstand.session import get_shuffle_partitions
from kickstand.sources.frames import cached

SALT_COLUMN = "_salt"

# Several salt buckets can hash to one task, so keep them well below the average partition size.
_SALT_BUCKETS_PER_TASK = 4

_EXACT_TYPES = (StringType, IntegralType, DateType)


def salt_join_keys(
    fact_df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a join, for use as an additional join key.

    A hot key's fact rows are split into salt buckets in proportion to its row count, and its
    lookup rows are replicated to each bucket. Null is treated as a key too. The salt is a hash of
    the string, integer and date columns, so fact rows should differ in those. Floating-point
    columns are excluded: the salt must be deterministic across task retries, and their sums are not.
    """
    hot_keys_df = F.broadcast(find_hot_keys(fact_df, key_cols))

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            hot_keys_df, F.xxhash64(*key_cols) == F.col("_key_hash"), "left"
        )
        return joined_df.drop("_key_hash").fillna(1, "_pieces")

    hash_cols = [
        field.name
        for field in fact_df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    row_salt = F.pmod(F.xxhash64(*hash_cols), "_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    return (
        with_bucket_count(fact_df).withColumn(SALT_COLUMN, row_salt).drop("_pieces"),
        with_bucket_count(lookup_df).withColumn(SALT_COLUMN, all_salts).drop("_pieces"),
    )


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the `_key_hash` and bucket count (`_pieces`) of each key that exceeds one salt bucket.

    Bucket size is a fraction of the total row count, so there are at most `_SALT_BUCKETS_PER_TASK`
    hot keys per shuffle partition for any input. The result is safe to collect and broadcast.
    """
    spark = df.sparkSession
    with cached(
        df.groupBy(F.xxhash64(*key_cols).alias("_key_hash")).count()
    ) as counts_df:
        total_rows = counts_df.agg(F.sum("count")).first()[0] or 1
        rows_per_bucket = max(
            total_rows / (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)), 1
        )
        hot_keys_df = counts_df.filter(F.col("count") > rows_per_bucket)
        hot_keys_df = hot_keys_df.select(
            "_key_hash", F.ceil(F.col("count") / rows_per_bucket).alias("_pieces")
        )
        return spark.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)
