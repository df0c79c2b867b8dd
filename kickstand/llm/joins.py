"""A salted shuffle join for skewed join keys."""

from pyspark.sql import DataFrame

from kickstand.operators.salting import SALT_COLUMN, salt_join_keys


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized fact table to a lookup table, salting hot keys across many tasks.

    Detecting hot keys takes one extra scan of `fact_df`. `lookup_df` is not evaluated until the
    result is.
    """
    fact_df, lookup_df = salt_join_keys(fact_df, lookup_df, [join_key])
    return fact_df.join(lookup_df, [join_key, SALT_COLUMN], how).drop(SALT_COLUMN)
