"""Column expressions for discovering files and routing them to tables by file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.entities import ENTITIES

CSV_SUFFIX = ".csv"
GZIP_SUFFIX = ".gz"


def is_discovered(suffix: str = CSV_SUFFIX) -> Column:
    """Check whether ``file_name`` is at the top level of the landing folder and has the suffix (case-sensitive)."""
    file_name = F.col("file_name")
    return file_name.endswith(suffix) & ~file_name.contains("/")


def target_table() -> Column:
    """Return the raw table of the first entity whose name appears in ``file_name`` (case-insensitive), or null."""
    when_clauses = " ".join(
        f"WHEN file_name RLIKE '(?i){entity.name}' THEN '{entity.raw_table}'"
        for entity in ENTITIES
    )
    return F.expr(f"CASE {when_clauses} END")
