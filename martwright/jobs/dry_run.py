"""Dry run of the load job: read and validate the landing folder without writing to any table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import Entity
from martwright.jobs.load import DEFAULT_OPTIONS, LoadOptions
from martwright.operators.joins import lookup_join
from martwright.operators.routing import route_files
from martwright.reports.files import classify_headers
from martwright.session import materialize_union, materialized
from martwright.sources.csv_lines import (
    IS_DATA_LINE,
    parse_lines,
    aggregate_block_stats,
)
from martwright.sources.landing import (
    compute_checksums,
    iter_file_batches,
    list_landing,
    small_file_read_settings,
    read_lines,
)

FINDINGS_SCHEMA = "file_name STRING, line_no BIGINT, problem STRING, line_text STRING, good_lines BIGINT, bad_lines BIGINT"


@dataclass(frozen=True)
class DryRunReport:
    """Result of a dry run. ``files`` has one row per CSV file, and ``malformed_lines`` one per invalid line."""

    files: DataFrame
    malformed_lines: DataFrame


def dry_run(
    folder: str, load_log: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DryRunReport:
    """Checksum and route every CSV file, and report which would load in full.

    All routed files are validated, including those already in the load log.
    """
    spark = load_log.sparkSession
    routed = materialized(
        route_files(list_landing(spark, folder), load_log, options.suffix).filter(
            "status != 'ignored'"
        )
    )
    files_to_validate = routed.filter("target_table IS NOT NULL")

    def iter_batch_findings() -> Iterator[DataFrame]:
        for _, batch in iter_file_batches(
            files_to_validate, options.files_per_batch, options.bytes_per_batch
        ):
            for entity in options.entities:
                if file_names := [
                    file.file_name
                    for file in batch
                    if file.target_table == entity.raw_table
                ]:
                    yield from _validate_lines(
                        read_lines(spark, folder, file_names), entity, options
                    )

    with small_file_read_settings(spark):
        findings = materialize_union(spark, iter_batch_findings(), FINDINGS_SCHEMA)
    malformed = findings.filter("line_no > 1").select(
        "file_name", "line_no", "problem", "line_text"
    )
    first_error_aggs = F.min("line_no").alias("first_bad_line"), F.min_by(
        "problem", "line_no"
    ).alias("first_problem")
    file_stats = files_to_validate.join(
        findings.filter("line_no = 1"), "file_name", "left"
    ).selectExpr(
        "file_name",
        "IF(size_bytes > 0, nvl(line_text, ''), NULL) AS header",
        "nvl(good_lines + bad_lines, 0) AS data_lines",
        "nvl(bad_lines, 0) AS bad_lines",
    )
    files = (
        routed.join(
            compute_checksums(
                routed.repartition(spark.sparkContext.defaultParallelism), folder
            ),
            "file_name",
        )
        .join(
            file_stats.join(classify_headers(file_stats), "file_name"),
            "file_name",
            "left",
        )
        .join(
            malformed.groupBy("file_name").agg(*first_error_aggs), "file_name", "left"
        )
        .withColumnRenamed("verdict", "header_verdict")
    )
    validation_cols = (
        "header_verdict",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        "first_problem",
    )
    would_load = "status = 'pending' AND bad_lines = 0 AS would_load"
    files = files.selectExpr(
        "file_name", "size_bytes", "md5", "target_table", *validation_cols, would_load
    )
    return DryRunReport(files, malformed)


def _validate_lines(
    lines: DataFrame, entity: Entity, options: LoadOptions
) -> Iterator[DataFrame]:
    """Yield headers and malformed lines with per-file counts. Parsed lines stay cached until the generator exits."""
    parsed = (
        parse_lines(lines, entity.columns, options.csv_format)
        .select(*lines.columns, "problem")
        .persist()
    )
    try:
        numbered = lookup_join(
            parsed,
            materialized(aggregate_block_stats(parsed)),
            ["file_name", "block_start"],
        )
        numbered = numbered.withColumn("line_no", F.expr("line_id + line_shift"))
        yield numbered.filter(f"line_no = 1 OR {IS_DATA_LINE} AND problem IS NOT NULL")
    finally:
        parsed.unpersist()
