"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def extend_schema(
    schema: StructType | str, extra_fields: StructType | str
) -> StructType:
    """Return a new schema with `extra_fields` appended."""
    return StructType([*as_schema(schema), *as_schema(extra_fields)])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal values without starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    row_type = as_schema(schema)
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the block exits. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
