"""The upload journal: one row per upload to the landing folder, including the full file content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.file_names import GZIP_SUFFIX, is_discovered
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import Order, first_per_key
from martwright.session import fits_broadcast, materialized
from martwright.sources.storage import write_files
from martwright.warehouse.specs import TableSpec

UPLOADS = TableSpec(
    "landing_files",
    {
        "upload_id": "BIGINT",
        "file_name": "STRING",
        "landed_at": "TIMESTAMP_NTZ",
        "csv_text": "STRING",
    },
    key=("upload_id",),
)

UPLOAD_ORDER = ("landed_at", "upload_id")

# Matches optional folder names without dots, followed by a file name with an extension.
_SAFE_PATH_PATTERN = r"\A([\w =-]{1,100}/){0,9}[\w =-]{1,100}(\.\w{1,9}){1,9}\z"


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload per file name, which reflects the current contents of the landing folder."""
    return _deduplicate_by_file_name(
        uploads_df, [F.desc(name) for name in UPLOAD_ORDER]
    )


def get_earliest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the earliest upload per file name, as seen by a reader that ingests each name once on arrival."""
    return _deduplicate_by_file_name(uploads_df, UPLOAD_ORDER)


def _deduplicate_by_file_name(uploads_df: DataFrame, order: Order) -> DataFrame:
    """Keep the first upload per file name by ``order``. Large journals use a semi join to avoid shuffling file content."""
    deduplicated_df = first_per_key(uploads_df, ["file_name"], order)
    if "csv_text" not in uploads_df.columns or fits_broadcast(uploads_df):
        return deduplicated_df
    return lookup_join(
        uploads_df,
        materialized(deduplicated_df.select("upload_id")),
        ["upload_id"],
        "left_semi",
    )


def explode_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Return one row per line: ``file_name``, a 1-based ``line_no`` and ``line_text`` without the line ending."""
    lines_df = uploads_df.select(
        "file_name",
        F.posexplode(F.split("csv_text", r"\r?\n")).alias("offset", "line_text"),
    )
    return lines_df.selectExpr(
        "file_name", "CAST(offset + 1 AS BIGINT) AS line_no", "line_text"
    )


def write_landing_files(uploads_df: DataFrame, folder: str) -> None:
    """Write uploads to ``folder`` as files. File names must be unique.

    Uploads that file discovery ignores are written only if their path is safe, so that ``../a.csv`` or
    ``a.csv/b`` cannot escape the folder or collide with a file that should be loaded.
    """
    writable_df = uploads_df.filter(
        is_discovered() | F.col("file_name").rlike(_SAFE_PATH_PATTERN)
    )
    write_files(writable_df.select("file_name", "csv_text"), folder)


def stage_compressed(uploads_df: DataFrame, folder: str) -> None:
    """Write uploads to ``folder`` as gzip files with ``.gz`` appended. File names must be unique."""
    write_files(
        uploads_df.select(F.concat("file_name", F.lit(GZIP_SUFFIX)), "csv_text"),
        folder,
        "gzip",
    )
