"""Row-level access policy: the admin role sees all rows, and other roles see only their granted regions.

Regions must match exactly, and a null region matches no grant. ``grants`` has the columns
``role_name`` and ``allowed_region``, and may contain nulls and duplicates.

Filtering trusts the role supplied by the caller. It does not protect against users with direct file access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join

ADMIN_ROLE = "ACCOUNTADMIN"


def filter_by_role(df: DataFrame, grants: DataFrame, role: str) -> DataFrame:
    """Return the rows visible to ``role``."""
    if role == ADMIN_ROLE:
        return df
    allowed_regions = grants.filter(F.col("role_name") == role).selectExpr(
        "allowed_region AS region"
    )
    return lookup_join(df, allowed_regions, ["region"], "left_semi").select(*df.columns)


def get_roles_per_region(grants: DataFrame) -> DataFrame:
    """Return each granted ``region`` with the array of non-admin ``roles`` that can access it."""
    valid_grants = grants.dropna().filter(F.col("role_name") != ADMIN_ROLE)
    return valid_grants.groupBy(F.col("allowed_region").alias("region")).agg(
        F.collect_set("role_name").alias("roles")
    )


def explode_by_role(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Emit each row once per role that can access it, with a leading ``role_name``. Handles all roles in one pass."""
    authorized_role = F.explode(
        F.array_append(F.coalesce("roles", F.array()), ADMIN_ROLE)
    )
    with_roles = lookup_join(df, get_roles_per_region(grants), ["region"], "left")
    return with_roles.select(authorized_role.alias("role_name"), *df.columns)


def get_known_roles(grants: DataFrame, *extra_roles: str) -> DataFrame:
    """Return the distinct ``role_name`` values across the admin role, ``grants`` and ``extra_roles``."""
    explicit_roles = grants.sparkSession.range(1).select(
        F.explode(F.lit([ADMIN_ROLE, *extra_roles])).alias("role_name")
    )
    return grants.select("role_name").dropna().union(explicit_roles).distinct()
