"""Business reports on the clean tables and the mart.

Sales are always aggregated before a join or a window, which limits skew by reducing a high-volume store
or customer to one row per month or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.entities import CUSTOMERS, VERSION_COLUMN
from martwright.functions.scalars import MONEY_TOTAL_TYPE, sum_money
from martwright.operators.cleaning import filter_valid_rows, version_rank
from martwright.operators.joins import as_of_day_join
from martwright.operators.ordering import max_per_key
from martwright.reports.inspection import union_by_name


def discount_rollup(mart: DataFrame) -> DataFrame:
    """Aggregate sales, customers and discounts per region and country, per region, and overall."""
    customer_totals = mart.groupBy("region", "country", "customer_id").agg(
        F.count("*").alias("sales"),
        F.sum("discount_applied").alias("total"),
        F.max("discount_applied").alias("most"),
    )
    measures = [
        F.zeroifnull(F.sum("sales")).alias("sale_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        (F.sum("total").cast("double") / F.sum("sales")).alias("avg_discount"),
        F.max("most").alias("max_discount"),
    ]
    level = (
        F.when(F.grouping("country") == 0, "country").otherwise("region").alias("level")
    )
    subtotals = customer_totals.groupingSets(
        [("region", "country"), ("region",)], "region", "country"
    ).agg(level, *measures)
    # Compute the grand total separately because Spark's rollup omits it for an empty mart.
    rollup = union_by_name(
        [subtotals, customer_totals.select(F.lit("total").alias("level"), *measures)]
    )
    return rollup.select("level", *(name for name in rollup.columns if name != "level"))


def monthly_store_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per store and month, with the change from the previous calendar month and a running total."""
    monthly_sales = sales.groupBy(
        "store_id", F.trunc("sale_date", "month").alias("month")
    ).agg(F.count("*").alias("sale_count"), sum_money("amount").alias("revenue"))
    store_window = Window.partitionBy("store_id").orderBy("month")
    is_consecutive = F.lag("month").over(store_window) == F.add_months("month", -1)
    revenue_change = F.when(
        is_consecutive, F.col("revenue") - F.lag("revenue").over(store_window)
    ).cast(MONEY_TOTAL_TYPE)
    running_revenue = F.sum("revenue").over(store_window).cast(MONEY_TOTAL_TYPE)
    return monthly_sales.withColumns(
        {"revenue_change": revenue_change, "running_revenue": running_revenue}
    )


def customer_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every customer's purchase totals, first and last sale dates, and longest gap between sale dates."""
    daily_sales = sales.groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("amount")
    )
    gap_days = F.datediff(
        "sale_date",
        F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date")),
    )
    totals = (
        daily_sales.withColumn("pause", gap_days)
        .groupBy("customer_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("amount").alias("revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.max("pause").alias("longest_gap_days"),
        )
    )
    product_counts = sales.groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("product_count")
    )
    return customers.join(
        totals.join(product_counts, "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "country",
        "coalesce(sale_count, 0) AS sale_count",
        "coalesce(product_count, 0) AS product_count",
        f"CAST(coalesce(revenue, 0) AS {MONEY_TOTAL_TYPE}) AS revenue",
        "first_sale_date",
        "last_sale_date",
        "longest_gap_days",
    )


def cohort_activity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyers, revenue and cohort size by registration month and months since registration."""
    cohorts = customers.select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_sales = sales.groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("month")
    )
    month_offset = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        monthly_sales.agg(F.sum("amount").alias("amount"))
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(F.count("*").alias("buyers"), sum_money("amount").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
    )


def with_customer_at_sale(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Join each sale to its customer's name and country as of the end of the sale date."""
    versions = filter_valid_rows(
        raw_customers, CUSTOMERS, f"DATE({VERSION_COLUMN}) AS sale_date"
    ).dropna(subset=VERSION_COLUMN)
    daily_versions = max_per_key(
        versions, ["customer_id", "sale_date"], version_rank(CUSTOMERS)
    ).selectExpr(
        "customer_id",
        "sale_date",
        "first_name",
        "last_name",
        "country",
        f"{VERSION_COLUMN} AS customer_updated",
    )
    facts = sales.select("sale_id", "customer_id", "sale_date")
    return as_of_day_join(facts, daily_versions, "customer_id", "sale_date").select(
        "sale_id", *daily_versions.columns
    )
