"""The results of :mod:`martwright.plans.access` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import WITH_SINGLE_RUN

_WITH_ROLES = f"""
{WITH_SINGLE_RUN},
grants AS (SELECT DISTINCT role_name, allowed_region AS region FROM role_region_map WHERE role_name != 'ACCOUNTADMIN'),
roles AS (SELECT role_name FROM grants UNION SELECT unnest(['ACCOUNTADMIN', 'VISITOR'])),
seen AS (
    SELECT 'ACCOUNTADMIN' AS role_name, * FROM mart
    UNION ALL SELECT role_name, mart.* FROM mart JOIN grants USING (region)
)
"""

SECURE_SALES_MART = f"{_WITH_ROLES} SELECT * FROM seen"

MART_TOTAL_BY_ROLE = f"""
{_WITH_ROLES} SELECT role_name, count(sale_id) AS total_count FROM roles LEFT JOIN seen USING (role_name) GROUP BY ALL
"""

REGION_ACCESS_COVERAGE = f"""
{_WITH_ROLES}
SELECT region, count(DISTINCT sale_id) AS mart_rows, count(DISTINCT role_name) - 1 AS role_count,
    role_count = 0 AS admin_only
FROM seen
GROUP BY region
"""

MISSPELLED_REGIONS = rf"""
{_WITH_ROLES}
SELECT role_name, mart.region, min(grants.region) AS granted_region, count(DISTINCT sale_id) AS hidden_rows
FROM mart
JOIN grants ON regexp_extract_all(lower(mart.region), '[\pL\pN]') = regexp_extract_all(lower(grants.region), '[\pL\pN]')
ANTI JOIN seen USING (role_name, sale_id)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_ROLE = f"""
{_WITH_ROLES}
SELECT role_name, (row_number() OVER (PARTITION BY role_name ORDER BY count(*) DESC, product_id))::INTEGER AS position,
    product_id, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count
FROM seen
GROUP BY role_name, product_id
QUALIFY position <= 10
"""
