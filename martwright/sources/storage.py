"""File operations that Spark's readers and writers lack: complete listings and control over file names.

Directory operations use the Hadoop FileSystem API, as tables do. Single-file I/O uses Arrow, which also
works on executors, so a landing folder must be on ``file:``, ``hdfs:``, ``s3a:``, ``gs:`` or ``abfss:``.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from martwright.session import new_scratch_path, session_defaults

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks skip the sort when writing at most this many partitions. By default, a task reads up to 32 files.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if missing and return its full URI. Paths without a scheme use the default file system."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
    return filesystem.resolvePath(path).toString()


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in the shared scratch space and delete it recursively on exit."""
    folder = new_scratch_path(spark, "working")
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def split_by(df: DataFrame, *partition_cols: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``df`` partitioned by ``partition_cols`` to enable partition pruning."""
    spark = df.sparkSession
    with working_folder(spark) as folder:
        with session_defaults(spark, _CONCURRENT_WRITER_SETTINGS):
            df.write.parquet(folder, mode="append", partitionBy=list(partition_cols))
        yield spark.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(
        f"{folder}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    )


class ListedFile(NamedTuple):
    """A file's name, size in bytes and modification time in microseconds."""

    name: str
    size: int
    modified: int


def list_files(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    """Yield a folder's files non-recursively, including the empty and hidden files that Spark skips."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    if not filesystem.exists(path):
        return
    if filesystem.getScheme() == "file":
        # Hadoop lists a mounted folder eagerly and fails on file names that contain a colon.
        with os.scandir(path.toUri().getPath()) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                yield ListedFile(
                    entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
                )
        return
    entries = filesystem.listStatusIterator(path)
    while entries.hasNext():
        if (entry := entries.next()).isFile():
            yield ListedFile(
                entry.getPath().getName(),
                entry.getLen(),
                entry.getModificationTime() * 1000,
            )


def inspect_files(
    files_df: DataFrame,
    folder: str,
    inspect_fn: Callable[[str, pa.NativeFile], Any],
    result_col: str,
    result_type: pa.DataType,
) -> DataFrame:
    """Call ``inspect_fn(file_name, file)`` on the executors and return each ``file_name`` with its result."""

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _get_arrow_fs_and_path(folder)
        for batch in batches:
            results = []
            for file_name in batch["file_name"].to_pylist():
                with filesystem.open_input_file(_safe_join(root, file_name)) as file:
                    results.append(inspect_fn(file_name, file))
            yield batch.append_column(result_col, pa.array(results, result_type))

    names_df = files_df.select("file_name")
    return names_df.mapInArrow(
        inspect_batches,
        f"file_name STRING, {result_col} {from_arrow_type(result_type).simpleString()}",
    )


def write_files(
    files_df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write each (relative path, text) row as a UTF-8 file under ``folder``, directly from the executors."""

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, root = _get_arrow_fs_and_path(folder)
        for name, text in rows:
            with _open_atomic_output(
                filesystem, _safe_join(root, name), compression
            ) as target:
                target.write(text.encode())

    files_df.foreachPartition(write_partition)


def copy_files(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    name_mapping: dict[str, str],
) -> None:
    """Copy files to new names in parallel on the executors, skipping targets that already exist."""

    def copy_partition(pairs: Iterable[Row]) -> None:
        (source_fs, source_root), (target_fs, target_root) = _get_arrow_fs_and_path(
            source_folder
        ), _get_arrow_fs_and_path(target_folder)
        for name, new_name in pairs:
            if target_fs.get_file_info(_safe_join(target_root, new_name)).is_file:
                continue
            source = source_fs.open_input_stream(
                _safe_join(source_root, name), compression=None
            )
            with source, _open_atomic_output(
                target_fs, _safe_join(target_root, new_name), None
            ) as target:
                target.upload(source)

    if name_mapping:
        pairs = pa.table(
            {"name": list(name_mapping), "new_name": list(name_mapping.values())}
        )
        spark.createDataFrame(pairs).foreachPartition(copy_partition)


def _get_hadoop_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_arrow_fs_and_path(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
    )


def _safe_join(root: str, name: str) -> str:
    """Join ``name`` to ``root``, rejecting path traversal because names come from input data."""
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a path below {root}")
    return f"{root}/{name}"


@contextmanager
def _open_atomic_output(
    filesystem: fs.FileSystem, path: str, compression: str | None
) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success, so a failed task's partial output is never loaded."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=compression) as stream:
        yield stream
    filesystem.move(temp_path, path)
