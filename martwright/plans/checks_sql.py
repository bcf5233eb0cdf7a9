"""The results of :mod:`martwright.plans.checks` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import (
    CUSTOMER_COLUMNS,
    CUSTOMER_TIE_BREAKERS,
    IS_COMPLETE,
    IS_MISSING_KEY,
    SALE_VERSION_ORDER,
    SALE_COLUMNS,
    SALE_TIE_BREAKERS,
    WITH_SINGLE_RUN,
)

LAYER_ROW_COUNTS = f"""
{WITH_SINGLE_RUN}
SELECT 'raw_sales' AS table_name, count(*) AS row_count FROM sales
UNION ALL SELECT 'raw_customers', count(*) FROM customers
UNION ALL SELECT 'cleaned_sales', count(*) FROM cleaned_sales
UNION ALL SELECT 'cleaned_customers', count(*) FROM cleaned_customers
UNION ALL SELECT 'sales_clean', count(*) FROM complete_sales
UNION ALL SELECT 'customers_clean', count(*) FROM cleaned_customers
UNION ALL SELECT 'sales_customers_mart', count(*) FROM mart
"""

_NEWEST_ROWS_TEMPLATE = """
SELECT layer,
    (row_number() OVER (PARTITION BY layer ORDER BY last_updated DESC NULLS LAST, {ties}))::INTEGER AS position,
    {columns}
FROM (SELECT 'raw' AS layer, {columns} FROM {name} UNION ALL SELECT 'cleaned', {columns} FROM cleaned_{name})
QUALIFY position <= 10
"""

NEWEST_SALES = WITH_SINGLE_RUN + _NEWEST_ROWS_TEMPLATE.format(
    name="sales",
    columns=SALE_COLUMNS,
    ties=f"sale_id DESC NULLS LAST, {SALE_TIE_BREAKERS}",
)

NEWEST_CUSTOMERS = WITH_SINGLE_RUN + _NEWEST_ROWS_TEMPLATE.format(
    name="customers",
    columns=CUSTOMER_COLUMNS,
    ties=f"customer_id DESC NULLS LAST, {CUSTOMER_TIE_BREAKERS}",
)

TOP_DISCOUNTS = f"""
{WITH_SINGLE_RUN}
SELECT (row_number() OVER (ORDER BY discount_applied DESC, sale_id))::INTEGER AS position, * FROM mart
QUALIFY position <= 10
"""

LOAD_LOG_HISTORY = "SELECT row_number() OVER (ORDER BY load_time DESC, file_name) AS position, * FROM file_load_log"

PRIMARY_KEY_VIOLATIONS = """
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem, count(*) AS row_count
FROM (
    SELECT 'raw_sales' AS table_name, sale_id::VARCHAR AS key_value FROM raw_sales
    UNION ALL SELECT 'raw_customers', customer_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'file_load_log', file_name FROM file_load_log
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, load_time, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table} GROUP BY load_time
    """
    for table, columns in (
        ("raw_sales", SALE_COLUMNS),
        ("raw_customers", CUSTOMER_COLUMNS),
    )
    for column in columns.split(", ")
)

VERSION_CONFLICTS = f"""
{WITH_SINGLE_RUN},
versions AS (
    SELECT 'raw_sales' AS table_name, sale_id AS record_id, last_updated FROM (SELECT DISTINCT {SALE_COLUMNS} FROM valid_sales)
    UNION ALL SELECT 'raw_customers', customer_id, last_updated FROM (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM valid_customers)
)
SELECT table_name, record_id, newest_updated, count(*) FILTER (last_updated = newest_updated) AS tied_versions,
    count(*) FILTER (last_updated IS NULL) AS undated_versions
FROM (SELECT *, max(last_updated) OVER (PARTITION BY table_name, record_id) AS newest_updated FROM versions)
GROUP BY ALL
HAVING tied_versions > 1 OR undated_versions > 0
"""

LATE_SALES_VERSIONS = f"""
{WITH_SINGLE_RUN}
SELECT load_time, data_source,
    count(*) FILTER (last_updated IS NULL) AS undated_rows,
    count(last_updated) FILTER (known IS NULL) AS first_rows,
    count(*) FILTER (last_updated > known) AS newer_rows,
    count(*) FILTER (last_updated = known) AS same_time_rows,
    count(*) FILTER (last_updated < known) AS late_rows
FROM (
    SELECT *,
        (SELECT max(p.last_updated) FROM valid_sales p WHERE p.sale_id = v.sale_id AND p.load_time < v.load_time)
            AS known
    FROM valid_sales v
)
GROUP BY ALL
"""

SALES_ROW_RECONCILIATION = f"""
{WITH_SINGLE_RUN},
fates AS (
    SELECT data_source,
        CASE WHEN {IS_MISSING_KEY} THEN 'missing_key'
             WHEN coalesce(discount_applied, 0) <= 0 THEN 'no_discount'
             WHEN row_number() OVER (PARTITION BY sale_id, {IS_MISSING_KEY}, discount_applied > 0 {SALE_VERSION_ORDER}) > 1
                 THEN 'superseded'
             WHEN NOT {IS_COMPLETE} THEN 'refused'
             WHEN customer_id NOT IN (SELECT customer_id FROM cleaned_customers) THEN 'no_customer'
             ELSE 'in_mart' END AS fate
    FROM sales
)
SELECT data_source, count(*) AS raw_rows,
    count(*) FILTER (fate = 'missing_key') AS missing_key,
    count(*) FILTER (fate = 'no_discount') AS no_discount,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'refused') AS refused,
    count(*) FILTER (fate = 'no_customer') AS no_customer,
    count(*) FILTER (fate = 'in_mart') AS in_mart
FROM fates
GROUP BY ALL
"""

ORPHAN_SALES = f"""
{WITH_SINGLE_RUN}
SELECT customer_id, if(customer_id IN (SELECT customer_id FROM customers), 'incomplete', 'unknown') AS reason,
    count(*) AS sale_count, sum(amount)::DECIMAL(20, 2) AS amount_sum, min(sale_date) AS first_sale_date
FROM complete_sales ANTI JOIN cleaned_customers USING (customer_id)
GROUP BY customer_id
"""
