"""The exact results of :mod:`martwright.plans.reporting` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import CUSTOMER_VERSION_ORDER, WITH_SINGLE_RUN

MART_DISCOUNT_ROLLUP = f"""
{WITH_SINGLE_RUN}
SELECT CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS level,
    region, country, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
    sum(discount_applied)::DOUBLE / count(*) AS avg_discount, max(discount_applied) AS max_discount
FROM mart
GROUP BY ROLLUP (region, country)
"""

MONTHLY_REVENUE = f"""
{WITH_SINGLE_RUN},
months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month, count(*) AS sale_count,
        sum(amount)::DECIMAL(20, 2) AS revenue
    FROM complete_sales
    GROUP BY ALL
)
SELECT m.*, (m.revenue - previous.revenue)::DECIMAL(20, 2) AS revenue_change,
    (sum(m.revenue) OVER (PARTITION BY m.store_id ORDER BY m.month))::DECIMAL(20, 2) AS running_revenue
FROM months m
LEFT JOIN months previous ON previous.store_id = m.store_id AND previous.month = m.month - INTERVAL 1 MONTH
"""

CUSTOMER_SALES_SUMMARY = f"""
{WITH_SINGLE_RUN}
SELECT customer_id, country, count(sale_id) AS sale_count, count(DISTINCT product_id) AS product_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue, min(sale_date) AS first_sale_date,
    max(sale_date) AS last_sale_date, nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM cleaned_customers
LEFT JOIN (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM complete_sales
) USING (customer_id)
GROUP BY ALL
"""

REGISTRATION_COHORTS = f"""
{WITH_SINGLE_RUN},
members AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM cleaned_customers
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS month_offset,
    count(DISTINCT customer_id) AS buyers, sum(amount)::DECIMAL(20, 2) AS revenue, cohort_size
FROM complete_sales JOIN members USING (customer_id)
GROUP BY ALL
"""

SALES_WITH_CUSTOMER_AT_SALE = f"""
{WITH_SINGLE_RUN}
SELECT sale_id, s.customer_id, sale_date, first_name, last_name, country, last_updated AS customer_updated
FROM (SELECT sale_id, customer_id, sale_date FROM cleaned_sales) s
LEFT JOIN valid_customers c ON c.customer_id = s.customer_id AND last_updated::DATE <= sale_date
QUALIFY row_number() OVER (PARTITION BY sale_id {CUSTOMER_VERSION_ORDER}) = 1
"""
