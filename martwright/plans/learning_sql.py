"""The exact results of :mod:`martwright.plans.learning` in DuckDB's SQL, by brute force."""

from martwright.plans.cleaning_sql import WITH_SINGLE_RUN

DUPLICATE_CUSTOMER_GROUPS = """
WITH RECURSIVE
addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers WHERE email LIKE '%@%'
),
links AS MATERIALIZED (
    SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
    FROM addresses one JOIN addresses other USING (address)
    WHERE one.customer_id != other.customer_id
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
"""

FREQUENT_PRODUCT_SETS = f"""
{WITH_SINGLE_RUN},
items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id AS item
    FROM cleaned_sales
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL
),
pairs AS (
    SELECT basket, a.item AS product_a, b.item AS product_b
    FROM items a JOIN items b USING (basket)
    WHERE a.item < b.item
),
found AS (
    SELECT product_a, product_b, NULL::BIGINT AS product_c FROM pairs
    UNION ALL SELECT product_a, product_b, item FROM pairs JOIN items USING (basket) WHERE item > product_b
)
SELECT product_a, product_b, product_c, count(*) AS basket_count, count(*) / (SELECT max(basket) FROM items) AS support
FROM found
GROUP BY product_a, product_b, product_c
HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT max(basket) FROM items)
"""
