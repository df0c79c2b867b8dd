"""Join a large, possibly skewed fact table to a lookup table with few rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from kickstand.operators.salting import SALT_COLUMN, salt_join_keys
from kickstand.sources.scratch import materialize

# Session config key and default for the maximum size of a broadcast table.
BROADCAST_LIMIT_CONF = "spark.kickstand.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class LookupTable:
    """A lookup table that is materialized once and picks a skew-safe join strategy by size.

    Tables within the `BROADCAST_LIMIT_CONF` limit are broadcast, which avoids shuffling the facts.
    For larger tables, both sides are shuffled and the fact table's hot keys are salted.
    """

    def __init__(self, df: DataFrame, *key: str, stored: bool = False):
        """Set `stored` to skip materialization when `df` is already backed by a table or cache."""
        self.key = key
        self.rows = df if stored else materialize(df, "lookup")
        self.size_in_bytes = _estimate_memory_bytes(self.rows)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_in_bytes <= int(limit)

    def join(
        self,
        facts_df: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Join distinct facts on the key and an optional condition; `how` is "inner" or "left".

        Salting scans `facts_df` twice, so it is materialized first unless cached or `stored` is set.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"A lookup joins 'inner' or 'left', not {how!r}.")
        for name in self.key:
            if dict(facts_df.dtypes)[name] != dict(self.rows.dtypes)[name]:
                raise TypeError(
                    f"The key {name} must have the same type on both sides."
                )
        if self.is_broadcast:
            lookup_df, join_keys = F.broadcast(self.rows), self.key
        else:
            facts_df = (
                facts_df
                if stored or facts_df.is_cached
                else materialize(facts_df, "facts")
            )
            facts_df, lookup_df = salt_join_keys(facts_df, self.rows, self.key)
            lookup_df, join_keys = lookup_df.hint("merge"), (*self.key, SALT_COLUMN)
        aliases = {name: f"_table_{name}" for name in join_keys}
        conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
        if where is not None:
            conditions.append(where)
        joined_df = facts_df.join(
            lookup_df.withColumnsRenamed(aliases), conditions, how
        )
        return joined_df.drop(SALT_COLUMN, *aliases.values())


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df`, which can be far larger than its Parquet size."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError(f"A lookup cannot measure {data_type.simpleString()}.")
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + _ROW_OVERHEAD_BYTES
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.ifnull(F.octet_length(value).cast("bigint"), F.lit(0)) + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)
