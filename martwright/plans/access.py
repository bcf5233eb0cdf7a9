"""Plans that apply the row-level access policy to the mart, using the export's grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.mart import build_mart_from_raw
from martwright.operators.row_policy import get_known_roles
from martwright.plans.scratch import REPORT_TIME, create_scratch_warehouse
from martwright.reports import roles
from martwright.reports.inspection import union_with_label
from martwright.session import run_concurrently
from martwright.sources.export import Export
from martwright.warehouse.access import SECURE_VIEW, create_mart_views, use_role

# A role expected to have no grants, included to show that such a role sees no rows.
UNPRIVILEGED_ROLE = "VISITOR"


def secure_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mart and query its secure view as each role, returning one row per role and visible sale.

    The session's mart views are left pointing at this mart, with no role set.
    """
    export = Export(spark, folder)
    warehouse = create_scratch_warehouse(export.sales)
    run_concurrently(
        spark,
        lambda: warehouse.role_map.append(export.grants),
        lambda: warehouse.mart.commit(
            _build_mart(export).selectExpr("*", "'insert' AS action"), REPORT_TIME
        ),
    )
    create_mart_views(warehouse)

    def read_as_role(role: str) -> DataFrame:
        use_role(spark, role)
        # Without coalesce, Spark unions identically bucketed scans into one task per bucket, which sorts all roles' rows.
        return spark.table(SECURE_VIEW).coalesce(warehouse.database.buckets)

    # A session has only one active role at a time, so the role names must be collected to the driver.
    views_by_role = {
        role: read_as_role(role)
        for (role,) in get_known_roles(export.grants, UNPRIVILEGED_ROLE).collect()
    }
    use_role(spark, None)
    return union_with_label(views_by_role, "role_name")


def mart_total_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mart rows visible to each role."""
    export = Export(spark, folder)
    return roles.row_counts_by_role(
        _build_mart(export), export.grants, UNPRIVILEGED_ROLE
    )


def region_access_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the roles with access to each region in the mart, to find rows visible only to the admin role."""
    export = Export(spark, folder)
    return roles.region_coverage(_build_mart(export), export.grants)


def misspelled_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find misspellings of each role's granted regions in the mart, and count the rows each one hides from that role."""
    export = Export(spark, folder)
    return roles.find_misspelled_regions(_build_mart(export), export.grants)


def top_products_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products among the rows visible to each role."""
    export = Export(spark, folder)
    return roles.best_sellers_by_role(_build_mart(export), export.grants)


def _build_mart(export: Export) -> DataFrame:
    return build_mart_from_raw(export.sales, export.customers)
