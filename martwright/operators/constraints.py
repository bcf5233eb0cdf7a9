"""Schema, NOT NULL and primary key constraints, none of which Parquet enforces."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add runtime checks that fail the job on a null in any of ``columns``, so that a write commits nothing."""
    null_checks = {
        name: F.expr(f"coalesce({name}, raise_error('required column {name} is null'))")
        for name in columns
    }
    return df.withColumns(null_checks)


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per null or duplicate value of ``key``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(f"{key} IS NULL OR row_count > 1")
        .selectExpr(
            f"CAST({key} AS STRING) AS key_value",
            f"IF({key} IS NULL, 'null_key', 'duplicate_key') AS problem",
            "row_count",
        )
    )
