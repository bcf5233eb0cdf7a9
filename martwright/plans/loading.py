"""Validate an export's uploads and load them as files on disk, either standalone or as part of the main job."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, ENTITIES, SALES, Entity
from martwright.functions.clock import timestamp, utc_now
from martwright.functions.file_names import (
    CSV_SUFFIX,
    GZIP_SUFFIX,
    is_discovered,
    target_table,
)
from martwright.functions.scalars import MONEY_TOTAL_TYPE, sum_money
from martwright.jobs import main
from martwright.jobs.load import LoadOptions, OnError, Selection, load_files
from martwright.jobs.rebuild import build_in_single_run
from martwright.operators.routing import get_latest_log_entries
from martwright.plans.scratch import (
    LOAD_TIME,
    REPORT_TIME,
    create_warehouse_with_files,
    seed_log_and_landing_files,
    create_scratch_warehouse,
)
from martwright.reports import files
from martwright.reports.inspection import union_with_label
from martwright.session import run_concurrently
from martwright.sources.csv_lines import PLAIN_CSV, QUOTED_CSV, CsvFormat
from martwright.sources.export import Export
from martwright.sources.uploads import get_latest_uploads, stage_compressed
from martwright.warehouse.catalog import Warehouse


def files_to_mart(
    spark: SparkSession, folder: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run the main job on the landing files and an empty warehouse, and return the mart."""
    warehouse = create_warehouse_with_files(Export(spark, folder))
    main.run(warehouse, now)
    return warehouse.mart.read()


def files_to_mart_next_run(
    spark: SparkSession, folder: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Seed a warehouse from the raw tables, run the main job, and return the mart with each row's change type."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    run_concurrently(
        spark,
        lambda: seed_log_and_landing_files(warehouse, export),
        lambda: warehouse.raw(SALES).add_run(export.sales, REPORT_TIME),
        lambda: warehouse.raw(CUSTOMERS).add_run(export.customers, REPORT_TIME),
        lambda: build_in_single_run(warehouse, export.raw, REPORT_TIME),
    )
    main.run(warehouse, now)
    action_label = F.expr("IF(action = 'insert', 'inserted', 'updated')")
    change_type = F.when(
        F.col("committed_at") == timestamp(now), action_label
    ).otherwise("unchanged")
    return warehouse.mart.state().select(
        *warehouse.mart.spec.columns, change_type.alias("change")
    )


class _InjectedFailure(Exception):
    """Raised to abort a run when testing restart recovery."""


def run_until_step(
    warehouse: Warehouse, last_step: str, now: datetime | None = None
) -> None:
    """Run the main job and abort it after ``last_step`` completes."""

    def fail_after_step(step: str) -> None:
        if step == last_step:
            raise _InjectedFailure(step)

    with suppress(_InjectedFailure):
        main.run(warehouse.reopened(), now, after_step=fail_after_step)


def files_to_mart_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Test restart recovery: abort the main job between writes three times, run it to completion, then rerun it.

    Returns the clean sales with an ``in_mart`` flag. The result must match that of an uninterrupted run.
    """
    warehouse = create_warehouse_with_files(Export(spark, folder))
    for last_step in ("raw_tables", "sales_clean", "customers_clean"):
        run_until_step(warehouse, last_step)
    main.run(warehouse.reopened())
    main.run(warehouse.reopened())
    mart_sale_ids = warehouse.mart.read().selectExpr("sale_id", "TRUE AS in_mart")
    return (
        warehouse.clean(SALES)
        .read()
        .join(mart_sale_ids, "sale_id", "left")
        .fillna({"in_mart": False})
    )


def ingest_landing_files(
    spark: SparkSession, folder: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load job and return the load status and latest log timestamp for each uploaded file name."""
    export = Export(spark, folder)
    warehouse = create_warehouse_with_files(export)
    report = load_files(warehouse, now).files
    # The job does not scan subfolders, so their files are missing from its report.
    file_statuses = (
        export.uploads.select("file_name").distinct().join(report, "file_name", "left")
    )
    return (
        file_statuses.fillna({"status": "ignored", "rows_loaded": 0})
        .join(get_latest_log_entries(warehouse.load_log.read()), "file_name", "left")
        .select("file_name", "status", "target_table", "rows_loaded", "logged_at")
    )


def load_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load each new sales file atomically and return the appended rows."""
    return _load_raw_rows(Export(spark, folder), SALES, PLAIN_CSV)


def load_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load each new customer file atomically and return the appended rows."""
    return _load_raw_rows(Export(spark, folder), CUSTOMERS, PLAIN_CSV)


def load_customers_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new customer files as quoted CSV, so names can contain commas, and return the appended rows."""
    return _load_raw_rows(Export(spark, folder), CUSTOMERS, QUOTED_CSV)


def _load_raw_rows(export: Export, entity: Entity, csv_format: CsvFormat) -> DataFrame:
    warehouse = create_warehouse_with_files(export)
    load_files(
        warehouse, LOAD_TIME, LoadOptions(entities=[entity], csv_format=csv_format)
    )
    return warehouse.raw(entity).rows().drop("load_time")


def load_sales_skip_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid lines from the new sales files, quarantine malformed lines, and return control totals per file."""
    warehouse = create_warehouse_with_files(Export(spark, folder))
    report = load_files(
        warehouse, LOAD_TIME, LoadOptions(entities=[SALES], on_error=OnError.SKIP_LINE)
    )
    processed_files = report.files.filter("status IN ('loaded', 'partial', 'failed')")
    amount_sum_expr = (
        f"CAST(coalesce(amount_sum, 0) AS {MONEY_TOTAL_TYPE}) AS amount_sum"
    )
    return processed_files.join(
        _compute_control_totals(warehouse), "file_name", "left"
    ).selectExpr("file_name", "status", "rows_loaded", "rows_rejected", amount_sum_expr)


def load_gzip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all sales files with gzip compression, load them, and return control totals per loaded file."""
    uploads = Export(spark, folder).uploads
    warehouse = create_scratch_warehouse(uploads)
    sales_files = get_latest_uploads(
        uploads.filter(is_discovered() & (target_table() == SALES.raw_table))
    )
    stage_compressed(sales_files, warehouse.landing_folder)
    report = load_files(
        warehouse,
        LOAD_TIME,
        LoadOptions(entities=[SALES], suffix=CSV_SUFFIX + GZIP_SUFFIX),
    )
    loaded_files = report.files.filter("status = 'loaded'").join(
        _compute_control_totals(warehouse), "file_name", "left"
    )
    return loaded_files.selectExpr(
        "file_name AS staged_name",
        "rows_loaded AS row_count",
        "amount_sum",
        "first_sale_date",
        "last_sale_date",
    )


def _compute_control_totals(warehouse: Warehouse) -> DataFrame:
    sales_by_file = warehouse.raw(SALES).rows().groupBy("file_name")
    return sales_by_file.agg(
        sum_money("amount").alias("amount_sum"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def reload_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reload files uploaded after their latest log entry and return the resulting raw row counts per file."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    run_concurrently(
        spark,
        lambda: seed_log_and_landing_files(warehouse, export),
        lambda: warehouse.raw(SALES).append(export.sales),
        lambda: warehouse.raw(CUSTOMERS).append(export.customers),
    )
    # Use arrival times from the upload journal; modification times only show when files were copied to the folder.
    upload_times = export.uploads.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at")
    )
    report = load_files(
        warehouse,
        utc_now(),
        LoadOptions(selection=Selection.CHANGED),
        upload_times=upload_times,
    )
    raw_rows = union_with_label(
        {entity.raw_table: warehouse.raw(entity).rows() for entity in ENTITIES},
        "target_table",
    )
    return (
        report.files.filter("status IN ('loaded', 'failed')")
        .join(
            raw_rows.groupBy("file_name", "target_table").count(),
            ["file_name", "target_table"],
            "left",
        )
        .selectExpr(
            "file_name",
            "target_table",
            "IF(status = 'loaded', 'reloaded', status) AS status",
            "rows_loaded AS rows_appended",
            "coalesce(count, 0) AS rows_after",
        )
    )


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each landing CSV file with its size, checksum, target table and whether its load is pending."""
    export = Export(spark, folder)
    return files.landing_inventory(export.uploads, export.load_log)


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line that would cause its file to fail loading, with its line number and first error."""
    return files.malformed_lines(Export(spark, folder).uploads)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each routed file's header with the expected schema."""
    return files.detect_header_drift(Export(spark, folder).uploads)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each upload as new, a copy under another name, a repeat, or changed content under an existing name."""
    return files.classify_uploads(Export(spark, folder).uploads)


def load_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the load log with the raw tables by file name."""
    export = Export(spark, folder)
    return files.reconcile_log(map(export.raw, ENTITIES), export.load_log)
