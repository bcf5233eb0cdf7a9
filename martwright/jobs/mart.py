"""Mart job: incrementally merge the clean sales and customers tables into the mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.entities import CUSTOMERS, ENTITIES, SALES, Entity
from martwright.jobs.clean import MergeReport
from martwright.operators.history import get_latest_versions
from martwright.operators.joins import lookup_join
from martwright.operators.mart import (
    MART_CUSTOMER_COLUMNS,
    MART_SALES_COLUMNS,
    get_affected_sales,
    compute_mart_changes,
    mart_rows,
)
from martwright.operators.row_policy import ADMIN_ROLE
from martwright.session import (
    estimate_size_bytes,
    fits_broadcast,
    materialized,
    run_concurrently,
)
from martwright.warehouse.access import read_mart
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.tables import VersionedTable

logger = logging.getLogger(__name__)


def merge_mart(warehouse: Warehouse, committed_at: datetime) -> MergeReport | None:
    """Update the mart to match the clean tables as of ``committed_at``.

    Return a report of the persisted inserts and updates, or ``None`` if the clean tables have no new commits.
    """
    mart = warehouse.mart
    since = mart.last_run()
    if not any(
        warehouse.clean(entity).runs(since, committed_at) for entity in ENTITIES
    ):
        return None
    mart.commit(compute_pending_changes(warehouse, since, committed_at), committed_at)
    return MergeReport(mart.written_at(committed_at))


def compute_pending_changes(
    warehouse: Warehouse, since: datetime | None, until: datetime
) -> DataFrame:
    """Compute the mart changes caused by clean table commits in the interval ``(since, until]``.

    Each history is filtered to the affected keys before selecting the latest versions. Sales from before ``since`` are
    read only if a customer is new or their name or country changed. They are read in a single pass if size limits
    allow; otherwise the affected ids are looked up first.
    """
    mart = warehouse.mart
    sales = warehouse.clean(SALES)
    customers = warehouse.clean(CUSTOMERS)
    if since is None:
        source_df = mart_rows(
            sales.state(until), customers.state(until), _ids(sales.rows(until=until))
        )
        return compute_mart_changes(mart.in_buckets(source_df), mart.state())
    affected_df = _ids(sales.rows(since, until))
    if (
        not customers.runs(since, until)
        or (
            changed_customers_df := _get_changed_customers(warehouse, since, until)
        ).isEmpty()
    ):
        latest_sales_df = get_latest_versions(sales.rows(since, until), [SALES.key])
    elif (prior_runs := sales.runs(until=since)) and _fits_one_pass(
        sales, changed_customers_df, prior_runs[0], since
    ):
        latest_sales_df = affected_df = materialized(
            get_affected_sales(
                sales.rows(until=until), changed_customers_df, prior_runs[0], since
            )
        )
    else:
        prior_ids_df = lookup_join(
            _ids(sales.rows(until=since)),
            changed_customers_df,
            ["customer_id"],
            "left_semi",
        )
        affected_df = affected_df.unionByName(materialized(prior_ids_df))
        latest_sales_df = sales.state(until, only=affected_df)
    # A changed customer's sale may have been reassigned since. It then matches no customer here and is left unchanged.
    source_df = mart_rows(
        latest_sales_df, customers.state(until, only=affected_df), _ids(affected_df)
    )
    return compute_mart_changes(
        mart.in_buckets(source_df), mart.state(only=affected_df)
    )


def _ids(sales: DataFrame) -> DataFrame:
    """Select the sale and customer ids of clean sales, which joins use to detect skewed keys.

    The filter removes no rows. Without it, Spark would infer it for only one of the two uses of the key counts and
    scan the input twice.
    """
    return sales.select("sale_id", "customer_id").filter("customer_id IS NOT NULL")


def _fits_one_pass(
    sales: VersionedTable,
    changed_customers_df: DataFrame,
    first_run: datetime,
    since: datetime,
) -> bool:
    """Return whether :func:`get_affected_sales` avoids a shuffle and sorts updates no larger than the first run.

    That size is a safe limit because tasks already sorted that much data to write the first run.
    """
    later_versions_df = sales.rows(first_run, since).select(
        *MART_SALES_COLUMNS, "committed_at"
    )
    return fits_broadcast(changed_customers_df) and estimate_size_bytes(
        later_versions_df
    ) <= estimate_size_bytes(sales.written_at(first_run))


def _get_changed_customers(
    warehouse: Warehouse, since: datetime, until: datetime
) -> DataFrame:
    customers = warehouse.clean(CUSTOMERS)
    changes_df = customers.rows(since, until)
    new_df, old_df = (
        get_latest_versions(versions_df, [CUSTOMERS.key]).select(MART_CUSTOMER_COLUMNS)
        for versions_df in (
            changes_df,
            customers.restricted(customers.rows(until=since), changes_df),
        )
    )
    return materialized(
        new_df.exceptAll(old_df).selectExpr(CUSTOMERS.key, "TRUE AS is_changed")
    )


def merge_runs(
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    merge_clean: Callable[[Entity, datetime], object],
    after_run: Callable[[datetime], object] = lambda run_time: None,
) -> None:
    """For each run time in order, call ``merge_clean`` to commit to both clean tables, then merge the mart.

    The mart merge reads the clean tables as of its own run, so it runs concurrently with the next run's clean merges.
    """

    def finalize_run(run_time: datetime) -> None:
        merge_mart(warehouse, run_time)
        after_run(run_time)

    pending_tasks = []
    for run_time in run_times:
        run_concurrently(
            warehouse.spark,
            *pending_tasks,
            *(partial(merge_clean, entity, run_time) for entity in ENTITIES),
        )
        pending_tasks = [partial(finalize_run, run_time)]
    run_concurrently(warehouse.spark, *pending_tasks)


def report_row_count(
    warehouse: Warehouse,
    role: str = ADMIN_ROLE,
    *,
    since: datetime | None = None,
    known: int = 0,
) -> int:
    """Log and return the number of mart rows visible to ``role``.

    Mart rows are never deleted, so if ``known`` gives the total row count at ``since``, only later runs need scanning.
    """
    mart = warehouse.mart
    if role != ADMIN_ROLE:
        total_count = read_mart(warehouse, role).count()
    elif since and mart.keeps_runs_after(since):
        total_count = known + mart.rows(since).filter("action = 'insert'").count()
    else:
        total_count = mart.count()
    logger.info("mart total_count for %s: %d", role, total_count)
    return total_count
