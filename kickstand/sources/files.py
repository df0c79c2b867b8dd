"""Helpers for marker files and directories on any Hadoop-compatible file system."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children."""
    fs, hadoop_path = resolve_filesystem(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_names(spark: SparkSession, pattern: str, levels: int = 1) -> list[str]:
    """Return the last `levels` components of each file or directory path matching a glob pattern."""
    fs, hadoop_path = resolve_filesystem(spark, pattern)
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return ["/".join(path.split("/")[-levels:]) for path in paths]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if not fs.rename(hadoop_path, resolve_filesystem(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def set_flag(spark: SparkSession, path: str, raised: bool) -> None:
    """Store a boolean as a one-byte (true) or empty (false) file, so it cannot be partially written."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        if raised:
            stream.writeBytes("1")
    finally:
        stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Return whether a flag is set, treating a missing file as false."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def run_once(spark: SparkSession, done_flag: str, action: Callable[[], None]) -> None:
    """Run an action, such as a table's initial load, unless a previous run completed it."""
    if not is_flag_set(spark, done_flag):
        action()
        set_flag(spark, done_flag, True)
