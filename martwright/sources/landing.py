"""List the files in the landing folder and read their lines.

Files are read in place by Spark's text source, which splits large files and decompresses ``.gz``
automatically. It cannot open files whose names start with ``_`` or ``.`` or contain a colon, so those
few files are read from a copy with an escaped name.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.file_names import CSV_SUFFIX, GZIP_SUFFIX
from martwright.operators.joins import lookup_join
from martwright.session import (
    materialize_union,
    materialized,
    new_scratch_path,
    session_defaults,
)
from martwright.sources.storage import (
    ListedFile,
    copy_files,
    inspect_files,
    list_files,
    make_folder,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES_PER_PAGE = 100_000
BYTES_PER_READ = 1 << 20
LISTING_SCHEMA = "file_name STRING, size_bytes BIGINT, landed_at TIMESTAMP_NTZ"

_UNREADABLE_NAME = re.compile(r"^[_.]|:")
_TO_ESCAPE = re.compile(r"^[_.]|[:%]")
_SCHEME_AND_HOST = r"\A[^/]++(//[^/]*+)?+"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_landing(
    spark: SparkSession, folder: str, page_size: int = NAMES_PER_PAGE
) -> DataFrame:
    """List ``file_name``, ``size_bytes`` and ``landed_at`` for the files directly in ``folder``, without opening them.

    A listing longer than one page is written to the shared scratch space page by page.
    """

    def page_to_df(page: Sequence[ListedFile]) -> DataFrame:
        struct_type = pa.struct(
            {
                "file_name": pa.string(),
                "size_bytes": pa.int64(),
                "landed_at": pa.timestamp("us"),
            }
        )
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(page, struct_type)), LISTING_SCHEMA
        )

    files = list_files(spark, folder)
    first_page = list(islice(files, page_size))
    if len(first_page) < page_size:
        return page_to_df(first_page)
    return materialize_union(
        spark,
        map(page_to_df, chain([first_page], batched(files, page_size))),
        LISTING_SCHEMA,
    )


def iter_file_batches(
    files: DataFrame, max_files: int, max_bytes: int
) -> Iterator[tuple[DataFrame, list[Row]]]:
    """Yield batches of files in name order, each as a DataFrame and as the list that Spark's reader needs."""

    def finalize_batch(batch: list[Row]) -> tuple[DataFrame, list[Row]]:
        return (
            files.filter(
                F.col("file_name").between(batch[0].file_name, batch[-1].file_name)
            ),
            batch,
        )

    batch, batch_bytes = [], 0
    for file in files.orderBy("file_name").toLocalIterator():
        if batch and (
            len(batch) == max_files or batch_bytes + file.size_bytes > max_bytes
        ):
            yield finalize_batch(batch)
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size_bytes
    if batch:
        yield finalize_batch(batch)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files over a week older than the latest seen."""
    return spark.readStream.option("maxFileAge", "100000d")


def compute_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Return each ``file_name`` with the ``md5`` checksum of its bytes."""

    def compute_md5(_name: str, file: pa.NativeFile) -> str:
        return hashlib.file_digest(file, "md5").hexdigest()

    return inspect_files(files, folder, compute_md5, "md5", pa.string())


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading thousands of files by explicit path.

    By default Spark starts one listing task per path and then reads at most 32 files per task,
    which would cause a small files problem in the raw tables.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "16k",
    }
    return session_defaults(spark, settings)


def read_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the lines of the given files. ``file_names`` must not be empty. See :func:`with_line_ids`."""
    escaped_folder = make_folder(spark, new_scratch_path(spark, "escaped"))
    escaped_names = copy_unreadable_files(spark, folder, escaped_folder, file_names)
    paths = [
        (
            f"{escaped_folder}/{escaped_names[name]}"
            if name in escaped_names
            else f"{folder}/{name}"
        )
        for name in file_names
    ]
    text_df = spark.read.text([_escape_glob(path) for path in paths], lineSep="\n")
    lines = with_line_ids(
        _with_file_metadata(
            text_df,
            F.col("_metadata.file_path").contains(escaped_folder.rpartition("/")[2]),
        )
    )
    return restore_trailing_carriage_returns(
        lines, spark.createDataFrame(pa.table({"file_name": file_names})), folder
    )


def restore_trailing_carriage_returns(
    lines: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Restore a carriage return stripped from the end of a file. Without a line feed it is data, not a line ending.

    The text source does not report whether a file's last line ended in a line feed, so tasks check each file's last byte.
    """
    trailing_cr_files = inspect_files(
        files, folder, _ends_with_carriage_return, "is_cut_short", pa.bool_()
    ).filter("is_cut_short")
    if not trailing_cr_files.count():
        return lines
    last_position = F.max(F.struct("block_start", "line_id")).alias("place")
    last_lines = (
        lines.groupBy("file_name")
        .agg(last_position)
        .join(trailing_cr_files, "file_name")
    )
    last_lines = materialized(last_lines.select("file_name", "place.*", "is_cut_short"))
    flagged_lines = lookup_join(
        lines, last_lines, ["file_name", "block_start", "line_id"], "left"
    )
    return flagged_lines.withColumn(
        "line_text", F.expr(r"line_text || IF(is_cut_short, '\r', '')")
    ).select(lines.columns)


def _ends_with_carriage_return(name: str, file: pa.NativeFile) -> bool:
    if not name.endswith(GZIP_SUFFIX):
        return file.read_at(1, max(file.size() - 1, 0)) == b"\r"
    gzip_stream = pa.CompressedInputStream(file, "gzip")
    last_chunk = b""
    while chunk := gzip_stream.read(BYTES_PER_READ):
        last_chunk = chunk
    return last_chunk.endswith(b"\r")


def stream_lines(
    spark: SparkSession,
    folder: str,
    escaped_folder: str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the lines of the CSV files in ``folder`` and the copies in ``escaped_folder``, reading each file name once."""

    def stream_folder(path: str, is_copy: bool) -> DataFrame:
        path = make_folder(spark, path)
        # Without recursive lookup, Spark would infer a table partition from a subfolder such as day=1.
        reader = create_file_stream_reader(spark).options(
            recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}"
        )
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        depth = re.sub(_SCHEME_AND_HOST, "", path).count("/")
        is_readable_child = F.col("_metadata.file_path").rlike(
            rf"{_SCHEME_AND_HOST}(/[^/]++){{{depth}}}/[^/:]++\z"
        )
        return _with_file_metadata(
            reader.text(_escape_glob(path), lineSep="\n").filter(is_readable_child),
            F.lit(is_copy),
        )

    return stream_folder(folder, False).union(stream_folder(escaped_folder, True))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is consecutive within each file block.

    A block is the file split that one task reads, and ``block_start`` is its byte offset. The rows
    must come directly from the scan. The ids give each line's position without requiring a sort.
    """
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def copy_unreadable_files(
    spark: SparkSession, folder: str, escaped_folder: str, file_names: Iterable[str]
) -> dict[str, str]:
    """Copy each file that Spark cannot open to ``escaped_folder`` once, and return a map of original to escaped names."""
    escaped_names = {
        name: _TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", name)
        for name in file_names
        if _UNREADABLE_NAME.search(name)
    }
    copy_files(spark, folder, escaped_folder, escaped_names)
    return escaped_names


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _with_file_metadata(text_df: DataFrame, is_copy: Column) -> DataFrame:
    name = F.col("_metadata.file_name")
    decoded_name = F.when(is_copy, _percent_decode(_percent_decode(name))).otherwise(
        _percent_decode(name)
    )
    return text_df.select(
        F.when(name.contains("%"), decoded_name).otherwise(name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line_text"),
    )


def _percent_decode(name: Column) -> Column:
    """Decode a URI-encoded file name as reported by Spark. ``url_decode`` alone would turn a plus sign into a space."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
