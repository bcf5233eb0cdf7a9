"""Operators that build the mart: clean sales enriched with the clean customer's name and country.

A sale is excluded until its customer exists. Mart rows are never deleted, so a sale that is later
reassigned to an unknown customer keeps its last row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, SALES
from martwright.functions.clock import timestamp
from martwright.operators.cleaning import get_complete_records
from martwright.operators.history import (
    get_latest_versions,
    with_previous_version,
    with_validity_interval,
)
from martwright.operators.joins import lookup_join
from martwright.session import materialized

MART_COLUMNS = (
    "sale_id",
    "customer_id",
    "first_name",
    "last_name",
    "product_id",
    "country",
    "region",
    "discount_applied",
)
_VALUE_COLUMNS = MART_COLUMNS[1:]
MART_SALES_COLUMNS = [name for name in MART_COLUMNS if name in SALES.columns]
MART_CUSTOMER_COLUMNS = [name for name in MART_COLUMNS if name in CUSTOMERS.columns]


def mart_rows(
    sales: DataFrame, customers: DataFrame, all_sales: DataFrame | None = None
) -> DataFrame:
    """Join clean sales with clean customers. If ``sales`` is a subset, ``all_sales`` can be used to detect hot keys."""
    joined = lookup_join(
        sales.select(MART_SALES_COLUMNS),
        customers.select(MART_CUSTOMER_COLUMNS),
        ["customer_id"],
        hot_in=all_sales,
    )
    return joined.select(*MART_COLUMNS)


def build_mart_from_raw(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Build the mart from all raw rows in a single run."""
    return mart_rows(
        get_complete_records(raw_sales, SALES),
        get_complete_records(raw_customers, CUSTOMERS),
    )


def get_affected_sales(
    history: DataFrame,
    changed_customers: DataFrame,
    first_run: datetime,
    since: datetime,
) -> DataFrame:
    """Return the current sales written after ``since`` or belonging to ``changed_customers``, in one scan.

    ``changed_customers`` has ``customer_id`` and an ``is_changed`` flag. Other versions matter only if they supersede
    an affected one. Inserts and rows from the history's ``first_run`` cannot, so they are dropped before the sort.
    """
    flagged = lookup_join(history, changed_customers, ["customer_id"], "left")
    is_affected = F.isnotnull("is_changed") | (F.col("committed_at") > timestamp(since))
    may_supersede = ~F.col("action").eqNullSafe("insert") & (
        F.col("committed_at") > timestamp(first_run)
    )
    return (
        get_latest_versions(flagged.filter(is_affected | may_supersede), [SALES.key])
        .filter(is_affected)
        .select(MART_SALES_COLUMNS)
    )


def compute_mart_changes(candidates: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the ``candidates`` that are new or differ from the existing mart row, with their ``action``."""
    existing = mart.select("sale_id", F.struct(*_VALUE_COLUMNS).alias("replaced"))
    return _drop_noop_updates(
        candidates.join(existing.hint("merge"), "sale_id", "left")
    )


def build_mart_intervals(
    sales_history: DataFrame, customers_history: DataFrame
) -> DataFrame:
    """Compute the temporal join of the two clean tables: one row per validity interval of each sale's mart row.

    Customer versions are joined to the distinct intervals of their sales, which are few regardless of sales volume,
    so each sale joins only the versions it overlaps. Customer versions that change no mart column are collapsed first.
    """
    sales = with_validity_interval(
        sales_history.select(*MART_SALES_COLUMNS, "committed_at"), [SALES.key]
    )
    sales = sales.select(
        *MART_SALES_COLUMNS, F.struct("valid_from", "valid_to").alias("span")
    )
    customer_versions = with_previous_version(
        customers_history.select(*MART_CUSTOMER_COLUMNS, "committed_at"),
        [CUSTOMERS.key],
        MART_CUSTOMER_COLUMNS,
    )
    customers = with_validity_interval(
        customer_versions.filter(
            ~F.struct(*MART_CUSTOMER_COLUMNS).eqNullSafe(F.col("replaced"))
        ),
        [CUSTOMERS.key],
    )
    sale_intervals = materialized(sales.select("customer_id", "span").distinct())
    overlaps = lookup_join(
        sale_intervals, customers.drop("replaced"), ["customer_id"]
    ).selectExpr(
        *MART_CUSTOMER_COLUMNS,
        "span",
        "greatest(valid_from, span.valid_from) AS valid_from",
        "least(valid_to, span.valid_to) AS valid_to",
    )
    overlaps = overlaps.filter("valid_to IS NULL OR valid_from < valid_to")
    return lookup_join(sales, overlaps, ["customer_id", "span"]).select(
        *MART_COLUMNS, "valid_from", "valid_to"
    )


def build_mart_history(intervals: DataFrame) -> DataFrame:
    """Return every row that incremental merges write to the mart, with ``action`` and ``committed_at``."""
    candidates = intervals.selectExpr(*MART_COLUMNS, "valid_from AS committed_at")
    return _drop_noop_updates(
        with_previous_version(candidates, ["sale_id"], _VALUE_COLUMNS)
    )


def _drop_noop_updates(candidates: DataFrame) -> DataFrame:
    """Drop unchanged rows so that a no-op run adds no history, and label the rest as inserts or updates."""
    changed = candidates.filter(
        ~F.struct(*_VALUE_COLUMNS).eqNullSafe(F.col("replaced"))
    )
    return changed.withColumn(
        "action", F.expr("IF(replaced IS NULL, 'insert', 'update')")
    ).drop("replaced")
