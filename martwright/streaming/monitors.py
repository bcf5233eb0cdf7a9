"""Tables maintained incrementally from raw sales: distinct versions, daily quality metrics and regional revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import SALES
from martwright.functions.clock import now_after, timestamp
from martwright.functions.scalars import all_not_null, count_where, sum_money
from martwright.operators.history import with_previous_version
from martwright.session import session_defaults
from martwright.streaming.runner import drain, follow_raw
from martwright.streaming.upserts import upsert_batch
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import TableSpec
from martwright.warehouse.tables import Table, VersionedTable

SALES_VERSIONS = TableSpec(
    "sales_versions",
    {**SALES.columns, "first_load_time": "TIMESTAMP_NTZ"},
    bookkeeping={"fingerprint": "BIGINT"},
    bucket_by="fingerprint",
)

SALES_QUALITY = TableSpec(
    "sales_quality",
    {
        "day": "DATE",
        "data_source": "STRING",
        "row_count": "BIGINT",
        "missing_key_rows": "BIGINT",
        "no_discount_rows": "BIGINT",
        "negative_amount_rows": "BIGINT",
    },
    key=("day", "data_source"),
)

REGION_REVENUE = TableSpec(
    "region_revenue",
    {
        "region": "STRING",
        "sale_date": "DATE",
        "sale_count": "BIGINT",
        "revenue": "DECIMAL(20,2)",
    },
    key=("region", "sale_date"),
)


def follow_distinct_versions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate sale versions into a table, no matter how late duplicates arrive, and return the table."""
    versions_table = warehouse.open(Table, SALES_VERSIONS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        versions_table.append(_find_new_versions(batch_df, versions_table))

    drain(warehouse, SALES_VERSIONS.name, follow_raw(warehouse, SALES), process_batch)
    return versions_table.read()


def _find_new_versions(batch_df: DataFrame, versions_table: Table) -> DataFrame:
    """Return the batch's distinct versions that are not yet stored, each with its earliest load time.

    Column values are also compared, so hash collisions cannot drop rows. Using a range predicate for this keeps
    the fingerprint as the only join key, which avoids shuffling the table because it is bucketed by fingerprint.
    """
    values = F.struct(*SALES.columns)
    incoming_df = batch_df.groupBy(*SALES.columns).agg(
        F.min("load_time").alias("first_load_time")
    )
    incoming_df = versions_table.in_buckets(
        incoming_df.withColumn("fingerprint", F.xxhash64(*SALES.columns))
    )
    existing_df = versions_table.rows().select(
        F.col("fingerprint").alias("stored_fingerprint"), values.alias("stored")
    )
    join_condition = F.expr("fingerprint = stored_fingerprint") & values.between(
        F.col("stored"), F.col("stored")
    )
    return incoming_df.join(existing_df.hint("merge"), join_condition, "left_anti")


def compute_daily_quality_metrics(sales: DataFrame) -> DataFrame:
    """Count total rows and rows with each data quality issue, by ``last_updated`` date and source system."""
    return sales.groupBy(F.to_date("last_updated").alias("day"), "data_source").agg(
        F.count("*").alias("row_count"),
        F.count_if(~all_not_null(SALES.needed)).alias("missing_key_rows"),
        count_where("(discount_applied > 0) IS NOT TRUE").alias("no_discount_rows"),
        count_where("amount < 0").alias("negative_amount_rows"),
    )


def follow_quality(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the table of :func:`compute_daily_quality_metrics` results and return it.

    Days and source systems have low cardinality, so these counts can use the state store. Each batch emits
    updated totals rather than increments, which makes the write idempotent.
    """
    quality_table = warehouse.open(VersionedTable, SALES_QUALITY)

    def process_batch(totals: DataFrame, _batch_id: int) -> None:
        quality_table.commit(totals, now_after(quality_table.last_run()))

    metrics_stream = compute_daily_quality_metrics(
        follow_raw(warehouse, SALES, files_per_batch)
    )
    # Limit shuffle partitions: each has its own state store, which is checkpointed on every batch.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            warehouse.spark.sparkContext.defaultParallelism
        )
    }
    with session_defaults(warehouse.spark, shuffle_settings):
        drain(warehouse, SALES_QUALITY.name, metrics_stream, process_batch, "update")
    return quality_table.read()


def follow_region_revenue(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert the sales stream, update sale count and revenue by region and day, and return the non-empty groups."""
    revenue_table = warehouse.open(VersionedTable, REGION_REVENUE)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        committed_at = now_after(
            warehouse.clean(SALES).last_run(), revenue_table.last_run()
        )
        upsert_batch(warehouse, SALES, batch_df, committed_at)
        sales_table = warehouse.clean(SALES)
        since = revenue_table.last_run()
        deltas_df = compute_revenue_deltas(
            sales_table.restricted(sales_table.rows(), sales_table.rows(since)), since
        )
        revenue_table.commit(
            _compute_updated_totals(revenue_table.read(), deltas_df), committed_at
        )

    drain(
        warehouse,
        REGION_REVENUE.name,
        follow_raw(warehouse, SALES, files_per_batch),
        process_batch,
    )
    return revenue_table.read().filter("sale_count > 0")


def compute_revenue_deltas(
    sales_history_df: DataFrame, since: datetime | None
) -> DataFrame:
    """Emit an addition for each version committed after ``since`` and a retraction for the version it replaced.

    Deriving deltas from the stored history rather than the batch counts each change exactly once across restarts.
    """
    changes_df = with_previous_version(
        sales_history_df, [SALES.key], ["region", "sale_date", "amount"]
    )
    if since is not None:
        changes_df = changes_df.filter(F.col("committed_at") > timestamp(since))
    addition = "struct(region, sale_date, 1L AS sale_count, amount AS revenue)"
    retraction = "struct(replaced.region, replaced.sale_date, -1L AS sale_count, -replaced.amount AS revenue)"
    return changes_df.selectExpr(
        f"inline(IF(replaced IS NULL, array({addition}), array({addition}, {retraction})))"
    )


def _compute_updated_totals(totals: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Apply the deltas to the totals and return only the affected groups."""
    combined_df = totals.withColumn("touched", F.lit(False)).unionByName(
        deltas_df.withColumn("touched", F.lit(True))
    )
    sums = [
        F.sum("sale_count").alias("sale_count"),
        sum_money("revenue").alias("revenue"),
    ]
    return (
        combined_df.groupBy(*REGION_REVENUE.key)
        .agg(*sums, F.max("touched").alias("touched"))
        .filter("touched")
    )
