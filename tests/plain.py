"""Helpers to build small DataFrames and verify results independently with DuckDB and Python."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.plans import get_reference_sql, with_shared_relations

TABLES = [
    f"{feed}_{source_type}"
    for feed in ("status", "info", "weather")
    for source_type in ("archive", "topic", "responses")
]


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    rows = []
    for part_path in sorted(csv_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_json_value(value, *path: str, kind):
    """Return the value at `path` if it has type `kind` and is not boolean or infinite, else None."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    is_invalid = isinstance(value, bool) or value in (math.inf, -math.inf)
    return value if isinstance(value, kind) and not is_invalid else None


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(get_reference_sql(name), data_dir)


def run_sql_with_shared_relations(statement: str, data_dir: str) -> pa.Table:
    return run_sql(with_shared_relations(statement), data_dir)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(*pair), (
                f"{name} differs: {actual.slice(index, 1).to_pylist()} "
                f"instead of {expected.slice(index, 1).to_pylist()}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(kind: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(kind):
            return pa.timestamp("us")
        return pa.list_(kind.value_type) if pa.types.is_list(kind) else kind

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
