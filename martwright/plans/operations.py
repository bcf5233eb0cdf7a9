"""Warehouse operations: scheduled runs, lenient cleaning, dry runs, cross-session checks, and recovery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, ENTITIES, LENIENT_ENTITIES, SALES, Entity
from martwright.functions.clock import timestamp
from martwright.jobs import main
from martwright.jobs.check import compute_control_totals
from martwright.jobs.clean import CleanOptions
from martwright.jobs.dry_run import dry_run
from martwright.jobs.rebuild import backfill, backfill_clean, build_in_single_run
from martwright.jobs.recovery import recover, snapshot
from martwright.operators.joins import lookup_join
from martwright.operators.mart import MART_COLUMNS
from martwright.plans.access import UNPRIVILEGED_ROLE
from martwright.plans.loading import run_until_step
from martwright.plans.scratch import (
    LOAD_TIME,
    REPORT_TIME,
    reopen_in_new_session,
    create_warehouse_with_files,
    create_scratch_warehouse,
)
from martwright.session import (
    materialize_union,
    new_scratch_path,
    map_concurrently,
    run_concurrently,
)
from martwright.sources.export import Export
from martwright.sources.storage import make_folder
from martwright.sources.uploads import write_landing_files, get_latest_uploads
from martwright.warehouse.tables import RETENTION

MONTHLY_RUNS = tuple(datetime(2025, month, 1, 6) for month in range(4, 8))


def scheduled_run_log(
    spark: SparkSession, folder: str, schedule: Sequence[datetime] = MONTHLY_RUNS
) -> DataFrame:
    """Seed a warehouse from the raw tables, run the main job on schedule as files land, and return the run log.

    To simulate a failure, the first run is interrupted before its mart merge and retried with the same run time.
    """
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales, disposable=False)
    run_concurrently(
        spark,
        lambda: warehouse.load_log.append(export.load_log),
        lambda: warehouse.raw(SALES).add_run(export.sales, REPORT_TIME),
        lambda: warehouse.raw(CUSTOMERS).add_run(export.customers, REPORT_TIME),
        lambda: build_in_single_run(warehouse, export.raw, REPORT_TIME),
    )
    for previous_run_time, run_time in pairwise([None, *schedule]):
        landed_df = export.uploads.filter(F.col("landed_at") <= timestamp(run_time))
        if previous_run_time:
            landed_df = landed_df.filter(
                F.col("landed_at") > timestamp(previous_run_time)
            )
        write_landing_files(get_latest_uploads(landed_df), warehouse.landing_folder)
        if not previous_run_time:
            run_until_step(warehouse, CUSTOMERS.clean_table, run_time)
        main.run(warehouse.reopened(), run_time)
    return warehouse.run_log.rows().selectExpr(
        "load_time AS run_time", *warehouse.run_log.spec.columns
    )


def documented_main_job(
    spark: SparkSession, folder: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run the main job with lenient cleaning, a quarantine and a stored cleaned layer; return the mart with emails."""
    warehouse = create_warehouse_with_files(Export(spark, folder))
    main.run(
        warehouse,
        now,
        cleaning=CleanOptions(LENIENT_ENTITIES, quarantine=True, store_cleaned=True),
    )
    emails_df = warehouse.clean(CUSTOMERS).read().select("customer_id", "email")
    return lookup_join(warehouse.mart.read(), emails_df, ["customer_id"]).select(
        *MART_COLUMNS, "email"
    )


def landing_folder_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the uploads to a landing folder and dry-run the load, reporting which files would load and any errors."""
    export = Export(spark, folder)
    landing_folder = make_folder(spark, new_scratch_path(spark, "landing"))
    write_landing_files(get_latest_uploads(export.uploads), landing_folder)
    return dry_run(landing_folder, export.load_log).files


def check_reopened_warehouse(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Backfill a persistent warehouse, reopen it in a new session, and return the check job's control totals."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales, disposable=False)
    run_concurrently(
        spark,
        lambda: backfill(warehouse, export.raw),
        lambda: warehouse.role_map.append(export.grants),
    )
    warehouse.clean(SALES).date_back(now - RETENTION)
    totals_df = compute_control_totals(
        reopen_in_new_session(warehouse), now, UNPRIVILEGED_ROLE
    )
    return materialize_union(spark, [totals_df], totals_df.schema.toDDL())


def recover_from_clones(
    spark: SparkSession, folder: str, snapshot_at: datetime = REPORT_TIME
) -> DataFrame:
    """Snapshot, drop and recover the clean tables and the mart. Return the mart with catch-up changes flagged."""
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)

    def backfill_entity(entity: Entity) -> None:
        warehouse.raw(entity).append(export.raw(entity))
        backfill_clean(warehouse, entity, export.raw(entity)).date_back(
            snapshot_at - RETENTION
        )

    with warehouse.shuffling_into_buckets():
        map_concurrently(spark, backfill_entity, ENTITIES)
    snapshot(warehouse, snapshot_at)
    for table in warehouse.versioned_tables():
        warehouse.database.unlist(table.storage_name)
    warehouse = warehouse.reopened()
    caught_up_at = recover(warehouse, snapshot_at)

    sale_flags_df, customer_flags_df = (
        warehouse.clean(entity)
        .written_at(caught_up_at)
        .selectExpr(entity.key, f"TRUE AS {entity.name}")
        for entity in (SALES, CUSTOMERS)
    )
    # Join only the key columns to customers to avoid shuffling the mart, which is co-bucketed with the clean sales.
    mart_df = warehouse.mart.read()
    customer_flags_by_sale_df = lookup_join(
        mart_df.select(SALES.key, CUSTOMERS.key), customer_flags_df, [CUSTOMERS.key]
    ).drop(CUSTOMERS.key)
    flagged_df = mart_df
    for flags_df in (
        sale_flags_df,
        warehouse.mart.in_buckets(customer_flags_by_sale_df),
    ):
        flagged_df = flagged_df.join(flags_df.hint("merge"), SALES.key, "left")
    return flagged_df.selectExpr(
        *MART_COLUMNS, "coalesce(sales, customers, FALSE) AS caught_up"
    )
