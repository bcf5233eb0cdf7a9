"""Time travel over the clean tables and the mart, using a history with one commit per ``load_time``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, ENTITIES, SALES, Entity
from martwright.jobs.rebuild import backfill_clean, backfill_mart
from martwright.jobs.recovery import DEFAULT_LOOKBACK, roll_back_run, restore, snapshot
from martwright.operators.history import (
    get_changes_since,
    with_changed_columns,
    with_validity_interval,
)
from martwright.operators.mart import MART_COLUMNS
from martwright.operators.merging import replay_history
from martwright.plans.scratch import REPORT_TIME, create_scratch_warehouse
from martwright.reports.inspection import union_with_label
from martwright.session import map_concurrently
from martwright.sources.export import Export, collect_run_times
from martwright.warehouse.access import read_mart
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.tables import RETENTION


def _create_backfilled_warehouse(
    export: Export, *entities: Entity, now: datetime | None = None
) -> Warehouse:
    """Create a scratch warehouse and backfill the clean tables for ``entities``.

    Exports do not record table creation times. If ``now`` is given, the tables are backdated to cover the full
    retention period.
    """
    warehouse = create_scratch_warehouse(export.raw(entities[0]))
    tables = map_concurrently(
        export.spark,
        lambda entity: backfill_clean(warehouse, entity, export.raw(entity)),
        entities,
    )
    for table in tables if now else []:
        table.date_back(now - RETENTION)
    return warehouse


def _create_warehouse_with_mart_history(export: Export) -> Warehouse:
    warehouse = create_scratch_warehouse(export.sales)
    backfill_mart(
        warehouse,
        replay_history(export.sales, SALES),
        replay_history(export.customers, CUSTOMERS),
    )
    return warehouse


def sales_clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row version of ``sales_clean``, with a validity interval based on commit times."""
    history = (
        _create_backfilled_warehouse(Export(spark, folder), SALES).clean(SALES).rows()
    )
    return with_validity_interval(history, [SALES.key]).selectExpr(
        *SALES.columns, "valid_from", "valid_to"
    )


def customers_clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row version of ``customers_clean``, with its validity interval and changed columns."""
    history = (
        _create_backfilled_warehouse(Export(spark, folder), CUSTOMERS)
        .clean(CUSTOMERS)
        .rows()
    )
    versions = with_validity_interval(
        with_changed_columns(history, [CUSTOMERS.key], CUSTOMERS.attributes),
        [CUSTOMERS.key],
    )
    return versions.selectExpr(
        *CUSTOMERS.columns, "valid_from", "valid_to", "changed_columns"
    )


def mart_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart's inserts and updates for each run. Applying them in order keeps a replica in sync."""
    return (
        _create_warehouse_with_mart_history(Export(spark, folder))
        .mart.rows()
        .selectExpr("committed_at", "action", *MART_COLUMNS)
    )


def sales_as_of_timestamp(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return ``sales_clean`` as of ``now - lookback``.

    The table exists from the first run onward, so earlier timestamps are rejected.
    """
    export = Export(spark, folder)
    as_of_time = now - lookback
    sales = _create_backfilled_warehouse(export, SALES).clean(SALES)
    if as_of_time < sales.exists_since():
        # Runs that wrote no rows do not appear in the table's history.
        sales.date_back(min(collect_run_times(export.sales), default=now))
    return sales.as_of(as_of_time, now)


def secure_mart_as_of(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME, role: str = "EUROPE"
) -> DataFrame:
    """Return the mart as of one hour ago, with row-level security applied for a regional role."""
    export = Export(spark, folder)
    warehouse = _create_warehouse_with_mart_history(export)
    warehouse.mart.date_back(now - RETENTION)
    warehouse.role_map.append(export.grants)
    return read_mart(warehouse, role, now - DEFAULT_LOOKBACK, now)


def snapshot_clean_tables(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Clone both clean tables as of one hour ago and return the records from both clones."""
    warehouse = _create_backfilled_warehouse(Export(spark, folder), *ENTITIES, now=now)
    clones = {
        name: warehouse.database.read(name).withColumn("record_id", F.col(entity.key))
        for name, entity in zip(snapshot(warehouse, now), ENTITIES, strict=True)
    }
    return union_with_label(clones, "clone_name").select(
        "clone_name", "record_id", "last_updated", "amount", "email"
    )


def restore_sales_clean(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Restore ``sales_clean`` as of one hour ago into a separate table and return that table."""
    warehouse = _create_backfilled_warehouse(Export(spark, folder), SALES, now=now)
    return warehouse.database.read(restore(warehouse, SALES, now))


def snapshot_diff(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the sales inserts and updates from the last hour, which a restore would undo."""
    history = replay_history(Export(spark, folder).sales, SALES)
    compare_columns = [name for name in SALES.columns if name != SALES.key]
    return get_changes_since(
        history, [SALES.key], compare_columns, now - DEFAULT_LOOKBACK
    ).selectExpr(
        "sale_id",
        "IF(old IS NULL, 'inserted', 'updated') AS change",
        "old.amount AS old_amount",
        "amount AS new_amount",
        "changed_columns",
    )


def expire_sales_history(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Apply the seven-day retention period to the ``sales_clean`` history and return the remaining versions."""
    sales = _create_backfilled_warehouse(Export(spark, folder), SALES).clean(SALES)
    sales.expire(now - RETENTION)
    return sales.rows().selectExpr(*SALES.columns, "committed_at")


def back_out_bad_run(
    spark: SparkSession,
    folder: str,
    bad_run_time: datetime = datetime(2025, 3, 20, 11, 30),
) -> DataFrame:
    """Return ``sales_clean`` with one run rolled back. ``differs`` flags rows that differ from the original table."""
    export = Export(spark, folder)
    warehouse = _create_backfilled_warehouse(export, SALES)
    repaired = roll_back_run(warehouse, SALES, export.sales, bad_run_time).read()
    row_struct = f"struct({', '.join(SALES.columns)})"
    original = (
        warehouse.clean(SALES).read().selectExpr(SALES.key, f"{row_struct} AS original")
    )
    differs_expr = f"{row_struct} IS DISTINCT FROM original AS differs"
    return repaired.join(original, SALES.key, "left").selectExpr(
        *SALES.columns, differs_expr
    )
