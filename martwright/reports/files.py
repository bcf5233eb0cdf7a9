"""Read-only checks on uploaded files and the load log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES
from martwright.functions.file_names import is_discovered, target_table
from martwright.functions.scalars import with_pushdown_barrier
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import with_lag
from martwright.operators.routing import route_files
from martwright.reports.inspection import union_by_name
from martwright.sources.csv_lines import IS_DATA_LINE, PLAIN_CSV, CsvFormat, parse_lines
from martwright.sources.uploads import (
    UPLOAD_ORDER,
    get_latest_uploads,
    explode_upload_lines,
)


def landing_inventory(uploads_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return the size, checksum, target table and pending status of each landed CSV file."""
    metadata_exprs = [
        "CAST(octet_length(csv_text) AS BIGINT) AS size_bytes",
        "md5(csv_text) AS md5",
    ]
    # Compute size and checksum before deduplicating to avoid shuffling file contents.
    files_df = get_latest_uploads(
        uploads_df.filter(is_discovered()).selectExpr(
            "file_name", *UPLOAD_ORDER, *metadata_exprs
        )
    )
    return route_files(files_df, load_log_df).selectExpr(
        "file_name",
        "landed_at",
        "size_bytes",
        "md5",
        "target_table",
        "status = 'pending' AS pending",
    )


def malformed_lines(
    uploads_df: DataFrame, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Return every line that would cause a landed file's load to fail, with the line's first parse error."""
    report_dfs = []
    for entity in ENTITIES:
        files_df = get_latest_uploads(
            uploads_df.filter(is_discovered() & (target_table() == entity.raw_table))
        )
        parsed_df = parse_lines(
            explode_upload_lines(files_df).filter(IS_DATA_LINE),
            entity.columns,
            csv_format,
        )
        report_dfs.append(
            parsed_df.select(
                "file_name",
                "line_no",
                with_pushdown_barrier("problem").alias("problem"),
                "line_text",
            )
        )
    return union_by_name(report_dfs).filter("problem IS NOT NULL")


def detect_header_drift(uploads_df: DataFrame) -> DataFrame:
    """Compare each routed file's header with the expected columns, ignoring case and surrounding spaces.

    Columns are loaded by position, so a ``reordered`` file silently loads values into the wrong columns.
    """
    first_line = F.regexp_extract("csv_text", r"\A\ufeff?([^\n]*?)(?:\r?\n|\z)", 1)
    routed_df = uploads_df.filter(is_discovered() & target_table().isNotNull())
    headers_df = routed_df.select(
        "file_name",
        *UPLOAD_ORDER,
        F.when(F.col("csv_text") != "", first_line).alias("header"),
    )
    return classify_headers(get_latest_uploads(headers_df))


def classify_headers(headers_df: DataFrame) -> DataFrame:
    """Classify the ``header`` of each routed ``file_name`` against its schema. Empty files have a null header."""
    column_names = F.transform(
        F.split(F.lower("header"), ","), lambda name: F.trim(name)
    )
    expected_columns = F.coalesce(
        *(
            F.when(target_table() == entity.raw_table, F.lit(list(entity.columns)))
            for entity in ENTITIES
        )
    )
    verdict_expr = """
        CASE WHEN header IS NULL THEN 'empty'
             WHEN names = expected THEN 'match'
             WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
             ELSE 'different' END AS verdict"""
    return headers_df.withColumns(
        {"names": F.coalesce(column_names, F.array()), "expected": expected_columns}
    ).selectExpr(
        "file_name",
        "size(names) AS header_fields",
        "size(array_except(expected, names)) AS missing_columns",
        verdict_expr,
    )


def classify_uploads(uploads_df: DataFrame) -> DataFrame:
    """Classify uploads by content to detect duplicates and changes that a log keyed by file name would miss.

    An upload with a known file name is a ``repeat`` of the previous upload or ``changed``. One with a new name
    is a ``copy`` of earlier content or ``new``. Comparing SHA-256 digests avoids shuffling file contents.
    """
    digests_df = uploads_df.selectExpr(
        "file_name", *UPLOAD_ORDER, "sha2(csv_text, 256) AS digest"
    )
    lagged_df = with_lag(
        digests_df, "file_name", UPLOAD_ORDER, "digest", "previous_digest"
    )
    first_uploads_df = digests_df.groupBy("digest").agg(
        F.min_by("upload_id", F.struct(*UPLOAD_ORDER)).alias("first_upload_id")
    )
    kind_expr = """
        CASE WHEN previous_digest = digest THEN 'repeat'
             WHEN previous_digest != digest THEN 'changed'
             WHEN first_upload_id != upload_id THEN 'copy'
             ELSE 'new' END AS kind"""
    return lookup_join(lagged_df, first_uploads_df, ["digest"]).selectExpr(
        "upload_id", "file_name", kind_expr, "first_upload_id"
    )


def reconcile_log(raw_dfs: Iterable[DataFrame], load_log_df: DataFrame) -> DataFrame:
    """Reconcile the load log with the raw rows by file name to find files loaded twice or never logged."""
    lineage_dfs = [
        raw_df.selectExpr("file_name", "load_time AS run", "FALSE AS is_entry")
        for raw_df in raw_dfs
    ]
    finding_expr = """
        CASE WHEN log_entries = 0 THEN 'not_logged'
             WHEN raw_rows = 0 THEN 'no_rows'
             WHEN raw_runs > 1 THEN 'loaded_again'
             WHEN log_entries > 1 THEN 'logged_again'
             ELSE 'ok' END"""
    return (
        union_by_name(
            [*lineage_dfs, load_log_df.selectExpr("file_name", "TRUE AS is_entry")]
        )
        .groupBy("file_name")
        .agg(
            F.count("run").alias("raw_rows"),
            F.countDistinct("run").alias("raw_runs"),
            F.count_if("is_entry").alias("log_entries"),
        )
        .withColumn("finding", F.expr(finding_expr))
    )
