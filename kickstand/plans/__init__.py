"""Named queries: functions that take (spark, data_dir) and return a DataFrame.

`data_dir` follows the layout described in `sources.dataset.Dataset`. A query that runs a job
creates a scratch directory under spark.checkpoint.dir and returns the output written there. To
retain the output, call the job directly.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of this package's modules."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The statements read views named after the tables and are written for clarity, not scale.
    Tests validate each query against its reference SQL.
    """
    sql_file = resources.files(__name__) / "sql" / f"{query_name}.sql"
    return (
        with_shared_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prefix a DuckDB statement with the shared relations used by `get_reference_sql` queries."""
    shared_sql_file = resources.files(__name__) / "sql" / "shared_relations.sql"
    return f"{shared_sql_file.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
