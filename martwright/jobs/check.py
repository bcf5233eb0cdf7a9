"""Check job: read-only inspection of every warehouse layer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import ENTITIES, SALES, VERSION_COLUMN
from martwright.functions.scalars import sum_money
from martwright.operators.cleaning import cleaned
from martwright.operators.row_policy import ADMIN_ROLE, get_known_roles
from martwright.reports.inspection import union_with_label
from martwright.warehouse.access import SECURE_VIEW, use_role
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import MART, cleaned_name

RECENT_LOOKBACK = timedelta(minutes=10)


def get_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the raw, cleaned and clean layers of both entities, keyed by table name."""
    layers = {}
    for entity in ENTITIES:
        raw_df = warehouse.raw(entity).read()
        clean_df = warehouse.clean(entity).read()
        layers |= {
            entity.raw_table: raw_df,
            cleaned_name(entity): cleaned(raw_df, entity),
            entity.clean_table: clean_df,
        }
    return layers


def compute_control_totals(
    warehouse: Warehouse, now: datetime, *extra_roles: str
) -> DataFrame:
    """Compute the row count, discount sum and latest update time per table and role.

    Covers every layer, the clean sales as of ``RECENT_LOOKBACK`` ago, and both mart views for each role.
    The roles are the administrator, all roles with a grant and ``extra_roles``. Clears the session role afterwards.
    """
    spark = warehouse.spark
    role_dfs = {
        ADMIN_ROLE: get_layers(warehouse)
        | {"sales_clean_past": warehouse.clean(SALES).ago(RECENT_LOOKBACK, now)}
    }
    # A session has only one active role, so collect the role names and iterate on the driver.
    for (role,) in get_known_roles(warehouse.role_map.read(), *extra_roles).collect():
        use_role(spark, role)
        role_dfs[role] = role_dfs.get(role, {}) | {
            view: spark.table(view) for view in (MART.name, SECURE_VIEW)
        }
    use_role(spark, None)
    totals = {
        role: union_with_label(
            {name: _totals(role_dfs[role][name]) for name in role_dfs[role]},
            "object_name",
        )
        for role in role_dfs
    }
    return union_with_label(totals, "role_name")


def _totals(df: DataFrame) -> DataFrame:
    discount, version = (
        F.col(name) if name in df.columns else F.lit(None).cast(SALES.columns[name])
        for name in ("discount_applied", VERSION_COLUMN)
    )
    totals = df.select(F.count("*"), sum_money(discount), F.max(version))
    return totals.toDF("row_count", "discount_sum", "newest_updated")
