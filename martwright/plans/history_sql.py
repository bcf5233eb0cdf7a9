"""The results of :mod:`martwright.plans.history` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import MART_ROW_COLUMNS, SALE_COLUMNS
from martwright.plans.merging_sql import (
    IS_LAST_RUN,
    MERGE_SALES_CLEAN,
    INCREMENTAL_CTES,
    WITH_RUNS,
)

_AS_OF_TEMPLATE = (
    "run_no = (SELECT max(run_no) FROM runs WHERE run_time <= TIMESTAMP '{}')"
)
_AS_OF_ONE_HOUR_AGO = _AS_OF_TEMPLATE.format("2025-03-20 11:00:00")
_AS_OF_TEN_MINUTES_AGO = _AS_OF_TEMPLATE.format("2025-03-20 11:50:00")

_VALIDITY_COLUMNS = "run_time AS valid_from, lead(run_time) OVER (PARTITION BY id ORDER BY run_no) AS valid_to"


def _changed_columns_sql(columns: str, new_alias: str, old_alias: str) -> str:
    change_exprs = (
        f"if({new_alias}.{name} IS DISTINCT FROM {old_alias}.{name}, '{name}', NULL)"
        for name in columns.split(", ")
    )
    return f"concat_ws(',', {', '.join(change_exprs)})"


SALES_CLEAN_HISTORY = f"""
{WITH_RUNS}
SELECT kept.*, {_VALIDITY_COLUMNS} FROM sales_steps JOIN runs USING (run_no) WHERE kept IS DISTINCT FROM was
"""

CUSTOMERS_CLEAN_HISTORY = f"""
{WITH_RUNS}
SELECT kept.*, {_VALIDITY_COLUMNS},
    if(was IS NULL, NULL, {_changed_columns_sql("first_name, last_name, email, registration_date, country", "kept", "was")})
        AS changed_columns
FROM customers_steps JOIN runs USING (run_no)
WHERE kept IS DISTINCT FROM was
"""

MART_CHANGE_FEED = f"""
{WITH_RUNS}
SELECT run_time AS committed_at, if(was IS NULL, 'insert', 'update') AS action, kept.*
FROM mart_steps JOIN runs USING (run_no)
WHERE kept IS DISTINCT FROM was
"""

SALES_AS_OF_TIMESTAMP = f"{WITH_RUNS} SELECT {SALE_COLUMNS} FROM sales_states WHERE {_AS_OF_TEN_MINUTES_AGO}"

RESTORE_SALES_CLEAN = (
    f"{WITH_RUNS} SELECT {SALE_COLUMNS} FROM sales_states WHERE {_AS_OF_ONE_HOUR_AGO}"
)

SECURE_MART_AS_OF = f"""
{WITH_RUNS}
SELECT {MART_ROW_COLUMNS} FROM mart_states
WHERE {_AS_OF_ONE_HOUR_AGO} AND region IN (SELECT allowed_region FROM role_region_map WHERE role_name = 'EUROPE')
"""

SNAPSHOT_CLEAN_TABLES = f"""
{WITH_RUNS}
SELECT 'SALES_CLEAN_CLONE_20250320_120000' AS clone_name, sale_id AS record_id, last_updated, amount, NULL AS email
FROM sales_states WHERE {_AS_OF_ONE_HOUR_AGO}
UNION ALL
SELECT 'CUSTOMERS_CLEAN_CLONE_20250320_120000', customer_id, last_updated, NULL, email
FROM customers_states WHERE {_AS_OF_ONE_HOUR_AGO}
"""

SNAPSHOT_DIFF = f"""
{WITH_RUNS}
SELECT new.sale_id, if(old.sale_id IS NULL, 'inserted', 'updated') AS change,
    old.amount AS old_amount, new.amount AS new_amount,
    if(old.sale_id IS NULL, NULL, {_changed_columns_sql(SALE_COLUMNS, "new", "old")}) AS changed_columns
FROM (FROM sales_states WHERE {IS_LAST_RUN}) new
LEFT JOIN (FROM sales_states WHERE {_AS_OF_ONE_HOUR_AGO}) old ON old.sale_id = new.sale_id
WHERE changed_columns IS DISTINCT FROM ''
"""

EXPIRE_SALES_HISTORY = f"""
SELECT {SALE_COLUMNS}, valid_from AS committed_at
FROM ({SALES_CLEAN_HISTORY})
WHERE valid_to IS NULL OR valid_to > TIMESTAMP '2025-03-13 12:00:00'
"""

BACK_OUT_BAD_RUN = f"""
SELECT repaired.*, {_changed_columns_sql(SALE_COLUMNS, "repaired", "original")} != '' AS differs
FROM (
    WITH RECURSIVE
    sales AS (FROM raw_sales WHERE load_time != TIMESTAMP '2025-03-20 11:30:00'),
    customers AS (FROM raw_customers),
    {INCREMENTAL_CTES}
    SELECT {SALE_COLUMNS} FROM sales_states WHERE {IS_LAST_RUN}
) repaired
LEFT JOIN ({MERGE_SALES_CLEAN}) original ON original.sale_id = repaired.sale_id
"""
