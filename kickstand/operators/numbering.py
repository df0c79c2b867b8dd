"""Assign consecutive, globally ordered row numbers without a single-partition sort."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.sources.frames import cached

_ROWS_PER_RANGE = 500_000

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


@contextmanager
def numbered(
    rows: DataFrame, name: str, order: Sequence[str], first: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows, numbered from `first` by `order`, and the next unused number.

    The rows are range-partitioned, and only per-partition counts are collected to the driver.
    """
    with cached(rows):
        n_partitions = rows.count() // _ROWS_PER_RANGE + 1
        sorted_df = rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(
            *order
        )
        with cached(
            sorted_df.withColumn(name, F.monotonically_increasing_id())
        ) as indexed_df:
            partition_id = F.shiftright(name, _ROW_BITS)
            row_index = F.col(name) % 2**_ROW_BITS
            row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
            offsets = [
                *accumulate(
                    (row_counts.get(n, 0) for n in range(n_partitions)), initial=first
                )
            ]
            yield indexed_df.withColumn(
                name, F.lit(offsets)[partition_id] + row_index
            ), offsets[-1]
