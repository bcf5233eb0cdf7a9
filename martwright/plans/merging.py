"""Set up a warehouse and populate its clean tables and mart from the raw tables."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES, Entity
from martwright.functions.clock import TICK
from martwright.jobs.clean import upsert_newer
from martwright.jobs.rebuild import (
    build_in_single_run,
    filter_by_load_time,
    replay_clean,
    replay_runs,
    replay_strictly,
)
from martwright.jobs.setup import set_up_warehouse
from martwright.operators.cleaning import get_complete_records
from martwright.operators.merging import get_upserted_rows
from martwright.plans.scratch import REPORT_TIME, create_scratch_warehouse
from martwright.reports import runs
from martwright.reports.inspection import count_table_rows, union_with_label
from martwright.session import checkpoint_to_scratch, run_concurrently
from martwright.sources.export import Export, collect_run_times


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse, populate its raw tables and load log, then recreate it.

    Returns each table's column names and its row counts before and after recreation.
    """
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    set_up_warehouse(warehouse)
    run_concurrently(
        spark,
        lambda: warehouse.raw(SALES).append(export.sales),
        lambda: warehouse.raw(CUSTOMERS).append(export.customers),
        lambda: warehouse.load_log.append(export.load_log),
    )
    counts_before = checkpoint_to_scratch(
        count_table_rows(
            {table.spec.name: table.read() for table in warehouse.main_tables()}
        )
    )
    set_up_warehouse(warehouse, replace=True)

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("rows_after"),
        )

    summary_after = union_with_label(
        {
            table.spec.name: summarize_table(table.read())
            for table in warehouse.main_tables()
        },
        "table_name",
    )
    return summary_after.join(counts_before, "table_name").selectExpr(
        "table_name", "column_names", "row_count AS rows_before", "rows_after"
    )


def mart_full_build(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Build both clean tables and the mart from all raw rows in a single run, and return the mart."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    build_in_single_run(warehouse, export.raw, now)
    return warehouse.mart.read()


def merge_sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each run into a persisted ``sales_clean`` table and return its final state."""
    return _merge_incrementally(Export(spark, folder).sales, SALES)


def merge_customers_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each run into a persisted ``customers_clean`` table and return its final state."""
    return _merge_incrementally(Export(spark, folder).customers, CUSTOMERS)


def _merge_incrementally(raw_rows: DataFrame, entity: Entity) -> DataFrame:
    warehouse = create_scratch_warehouse(raw_rows)
    replay_clean(warehouse, entity, raw_rows, collect_run_times(raw_rows))
    return warehouse.clean(entity).read()


def merge_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each run into both clean tables and the mart, and return the mart's final state."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    replay_runs(warehouse, export.raw)
    return warehouse.mart.read()


def merge_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales from all earlier runs, upsert only the latest batch, and return the rows it changed."""
    raw_sales = Export(spark, folder).sales
    warehouse = create_scratch_warehouse(raw_sales)
    latest_run_time = max(collect_run_times(raw_sales), default=REPORT_TIME)
    upsert_newer(
        warehouse,
        SALES,
        get_complete_records(
            filter_by_load_time(raw_sales, None, latest_run_time - TICK), SALES
        ),
        latest_run_time - TICK,
    )
    merge_result = upsert_newer(
        warehouse,
        SALES,
        get_complete_records(
            filter_by_load_time(raw_sales, latest_run_time - TICK, latest_run_time),
            SALES,
        ),
        latest_run_time,
    )
    return get_upserted_rows(merge_result.decisions, SALES).select(
        *SALES.columns, "action", "previous_updated"
    )


def strict_sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each run atomically and return one row per run showing whether it committed or failed."""
    raw_sales = Export(spark, folder).sales
    run_results = [
        asdict(run)
        for run in replay_strictly(
            create_scratch_warehouse(raw_sales), SALES, raw_sales
        )
    ]
    schema = "load_time TIMESTAMP_NTZ, change_rows BIGINT, violating_rows BIGINT, status STRING, total_rows BIGINT"
    return spark.createDataFrame(
        pa.Table.from_pylist(run_results) if run_results else [], schema
    )


def merge_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows inserted, updated, rejected or left unchanged by the merge, per run and table."""
    export = Export(spark, folder)
    return runs.merge_statistics(export.sales, export.customers)


def layer_counts_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the raw tables, the clean tables and the mart after each run."""
    export = Export(spark, folder)
    return runs.table_growth(export.sales, export.customers)


def stale_mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return mart rows that are stale because their sale was reassigned to an unknown customer."""
    export = Export(spark, folder)
    return runs.find_stale_mart_rows(export.sales, export.customers)


def rebuild_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales that differ between the incrementally maintained table and a full rebuild, with the cause."""
    return runs.detect_rebuild_drift(Export(spark, folder).sales, SALES)


def refused_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sale versions quarantined by merges, with their missing fields and when a later version resolved them."""
    return runs.get_quarantined_versions(Export(spark, folder).sales, SALES)


def mart_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count new sales by arrival run and mart entry run, to show delays caused by late-arriving customer records."""
    export = Export(spark, folder)
    return runs.mart_entry_delays(export.sales, export.customers)
