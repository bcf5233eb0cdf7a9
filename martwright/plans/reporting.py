"""Business reports and estimates over the cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CUSTOMERS, SALES
from martwright.operators.cleaning import cleaned, get_complete_records
from martwright.operators.mart import build_mart_from_raw
from martwright.reports import estimates, revenue
from martwright.sources.export import Export


def mart_discount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the mart by region and country, with subtotals per region and a grand total."""
    export = Export(spark, folder)
    return revenue.discount_rollup(build_mart_from_raw(export.sales, export.customers))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per store and month, with the month-over-month change and a running total."""
    return revenue.monthly_store_revenue(
        get_complete_records(Export(spark, folder).sales, SALES)
    )


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase totals and dates for every cleaned customer."""
    export = Export(spark, folder)
    return revenue.customer_summary(
        get_complete_records(export.sales, SALES), cleaned(export.customers, CUSTOMERS)
    )


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer counts and revenue by monthly registration cohort and month offset."""
    export = Export(spark, folder)
    return revenue.cohort_activity(
        get_complete_records(export.sales, SALES), cleaned(export.customers, CUSTOMERS)
    )


def sales_with_customer_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sale to the customer version as of the sale date, rather than the latest version used by the mart."""
    export = Export(spark, folder)
    return revenue.with_customer_at_sale(cleaned(export.sales, SALES), export.customers)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of sales and buyers."""
    return estimates.estimate_distinct_per_run(
        Export(spark, folder).sales, {"sales": "sale_id", "customers": "customer_id"}
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts in each region."""
    return estimates.estimate_amount_quantiles(
        cleaned(Export(spark, folder).sales, SALES), "region"
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers, products and stores account for at least 1% of the raw sales rows."""
    return estimates.find_heavy_hitters(
        Export(spark, folder).sales, ["customer_id", "product_id", "store_id"]
    )
