"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources import files

# Directories of the tables materialized in the innermost `freed_afterwards` block.
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickstand-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = f"{shared_root(spark)}/kickstand-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to scratch storage so it is computed once and survives executor loss."""
    scratch_dir = create_scratch_dir(rows.sparkSession, label)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return _store(rows, scratch_dir)


@contextmanager
def freed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit. The block must write its results elsewhere."""
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            _delete_scratch_dir(spark, scratch_dir)


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "batch")
    try:
        yield _store(rows, scratch_dir)
    finally:
        _delete_scratch_dir(rows.sparkSession, scratch_dir)


@contextmanager
def own_schema(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog schema for tables that must not overwrite real ones or outlive a run.

    The schema is dropped on exit. The tables' data files and DataFrames read from them stay valid.
    """
    name = f"kickstand_{uuid.uuid4().hex}"
    location = (
        create_scratch_dir(spark, "schema").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{location}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP SCHEMA {name} CASCADE")


def _delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.resolve_filesystem(spark, own_folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _store(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
