"""Select the latest or earliest record per key, using partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return `value_cols` from the latest record per key, including nulls, plus any `aggregates`.

    Rows that tie on `order_cols` must be duplicates. A single order column must not contain nulls;
    with multiple order columns, nulls sort first.
    """
    return _select_row_per_key(
        F.max_by, df, key_cols, order_cols, value_cols, aggregates
    )


def earliest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Like `get_latest_records`, but return the earliest record per key."""
    return _select_row_per_key(
        F.min_by, df, key_cols, order_cols, value_cols, aggregates
    )


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    grouped = df.groupBy(*key_cols)
    value_cols = list(dict.fromkeys(value_cols))
    if len(order_cols) == 1:
        # Aggregating per column allows a hash aggregate for numeric types; a struct forces a sort.
        return grouped.agg(
            *(agg_func(name, order_cols[0]).alias(name) for name in value_cols),
            *aggregates,
        )
    aggregated_df = grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_picked"),
        *aggregates,
    )
    return aggregated_df.select(
        *key_cols, "_picked.*", *aggregated_df.columns[len(key_cols) + 1 :]
    )
