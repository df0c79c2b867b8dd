"""Shared-storage I/O for tasks that read and write file formats Spark cannot write natively."""

import fcntl
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark.sql import SparkSession

from kickstand.sources import files


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified path. Raise if it is not empty."""
    files.make_dirs(spark, path)
    fs, hadoop_path = files.resolve_filesystem(spark, path)
    if fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty.")
    return files.qualify_path(spark, path)


def mounted_path(path: str) -> str | None:
    """Return the local OS path for a path on a mounted filesystem, or None for other storage."""
    match = re.fullmatch(r"(?:file:)?/+(.*)", path)
    return f"/{match[1]}" if match else None


def cache_locally(source_dir: str, cache_dir: str) -> str:
    """Copy a directory to the local cache once across processes. Its basename must be unique."""
    fs, source_path = _resolve_filesystem(source_dir)
    cached_path = os.path.join(cache_dir, source_path.rpartition("/")[2])
    with open(f"{cached_path}.lock", "wb") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(cached_path):
            os.makedirs(f"{cached_path}.draft", exist_ok=True)
            copy_files(source_path, f"{cached_path}.draft", fs, LocalFileSystem())
            os.rename(f"{cached_path}.draft", cached_path)
    return cached_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` on success.

    Readers never see partial output from a lost executor. Task retries are idempotent, writing the
    same content to the same path.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if local_path := mounted_path(path):
        return LocalFileSystem(), local_path
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
