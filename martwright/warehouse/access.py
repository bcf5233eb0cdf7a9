"""Role-based row-level security for the mart.

Spark has no built-in roles, so the active role is a session variable and the views that use it are
temporary. They are created when a warehouse is set up or opened, and return no rows until a role is set.
"""

from __future__ import annotations

from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.row_policy import ADMIN_ROLE, filter_by_role
from martwright.warehouse.specs import MART

if TYPE_CHECKING:
    from martwright.warehouse.catalog import Warehouse

SECURE_VIEW = "secure_sales_mart"
ACTIVE_ROLE = "session.active_role"


def use_role(spark: SparkSession, role: str | None) -> None:
    """Set the role for subsequent reads of the views. Existing DataFrames keep the role they were created with."""
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {ACTIVE_ROLE} STRING DEFAULT :role",
        {"role": role},
    )


def create_mart_views(warehouse: Warehouse) -> None:
    """Create temp views of the mart under its own name and as ``secure_sales_mart``, both filtered by the active role."""
    spark = warehouse.spark
    mart_sql = warehouse.mart.current_sql()
    use_role(spark, None)
    allowed_regions_sql = f"SELECT allowed_region FROM {warehouse.role_map.name} WHERE role_name = {ACTIVE_ROLE}"
    row_filter = f"{ACTIVE_ROLE} = '{ADMIN_ROLE}' OR region IN ({allowed_regions_sql})"
    for view in (MART.name, SECURE_VIEW):
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM ({mart_sql}) WHERE {row_filter}"
        )


def read_mart(
    warehouse: Warehouse,
    role: str,
    as_of: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the mart rows visible to ``role``, optionally as of a past time.

    The row policy is applied to the snapshot rather than the history. Otherwise, an older version of a sale
    that changed region would still appear in its previous region.
    """
    mart_df = (
        warehouse.mart.read() if as_of is None else warehouse.mart.as_of(as_of, now)
    )
    return filter_by_role(mart_df, warehouse.role_map.read(), role)
