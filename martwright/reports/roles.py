"""Reports on the mart rows visible to each role. Rows are aggregated before being exploded by role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordering import top_per_key
from martwright.operators.row_policy import (
    ADMIN_ROLE,
    get_known_roles,
    explode_by_role,
    get_roles_per_region,
)
from martwright.reports.inspection import SAMPLE_SIZE


def row_counts_by_role(
    mart: DataFrame, grants: DataFrame, *extra_roles: str
) -> DataFrame:
    """Count the mart rows visible to each known role and to each of ``extra_roles``."""
    visible_counts = explode_by_role(mart.groupBy("region").count(), grants).select(
        "role_name", "count"
    )
    zero_counts = get_known_roles(grants, *extra_roles).withColumn("count", F.lit(0))
    return (
        visible_counts.union(zero_counts)
        .groupBy("role_name")
        .agg(F.sum("count").alias("total_count"))
    )


def region_coverage(mart: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each mart region's row count, the number of roles with access, and whether it is admin-only."""
    region_counts = mart.groupBy("region").agg(F.count("*").alias("mart_rows"))
    return region_counts.join(
        get_roles_per_region(grants), "region", "left"
    ).selectExpr(
        "region",
        "mart_rows",
        "coalesce(array_size(roles), 0L) AS role_count",
        "roles IS NULL AS admin_only",
    )


def find_misspelled_regions(mart: DataFrame, grants: DataFrame) -> DataFrame:
    """Find region values that hide mart rows from a role only because of case, whitespace or punctuation."""
    role_grants = grants.dropna().filter(F.col("role_name") != ADMIN_ROLE)
    spellings = F.collect_set("allowed_region").alias("spellings")
    role_grants = role_grants.groupBy(
        "role_name", _normalize_region("allowed_region")
    ).agg(spellings)
    region_counts = (
        mart.groupBy("region")
        .agg(F.count("*").alias("hidden_rows"))
        .select("*", _normalize_region("region"))
    )
    return (
        region_counts.join(role_grants, "bare")
        .filter("NOT array_contains(spellings, region)")
        .selectExpr(
            "role_name",
            "region",
            "array_min(spellings) AS granted_region",
            "hidden_rows",
        )
    )


def _normalize_region(col_name: str) -> Column:
    return F.regexp_replace(F.lower(col_name), r"[^\p{L}\p{N}]", "").alias("bare")


def best_sellers_by_role(
    mart: DataFrame, grants: DataFrame, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each role's top ``k`` products by number of visible sales, breaking ties by lowest product id."""
    purchases = explode_by_role(
        mart.groupBy("region", "product_id", "customer_id").count(), grants
    )
    product_totals = purchases.groupBy("role_name", "product_id").agg(
        F.sum("count").alias("sale_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )
    top_products = top_per_key(
        product_totals, ["role_name"], [F.desc("sale_count"), "product_id"], k
    )
    return top_products.select(
        "role_name", "position", "product_id", "sale_count", "customer_count"
    )
