"""The results of :mod:`martwright.plans.cleaning` in DuckDB's SQL, and the one-run tables that others build on."""

SALE_COLUMNS = "sale_id, customer_id, product_id, store_id, sale_date, amount, discount_applied, region, data_source, last_updated"
CUSTOMER_COLUMNS = "customer_id, first_name, last_name, email, registration_date, country, last_updated"
MART_ROW_COLUMNS = "sale_id, customer_id, first_name, last_name, product_id, country, region, discount_applied"

SALE_TIE_BREAKERS = """customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
    sale_date DESC NULLS LAST, amount DESC NULLS LAST, discount_applied DESC NULLS LAST,
    region DESC NULLS LAST, data_source DESC NULLS LAST"""
CUSTOMER_TIE_BREAKERS = """first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    registration_date DESC NULLS LAST, country DESC NULLS LAST"""

SALE_VERSION_ORDER = f"ORDER BY last_updated DESC NULLS FIRST, {SALE_TIE_BREAKERS}"
CUSTOMER_VERSION_ORDER = (
    f"ORDER BY last_updated DESC NULLS FIRST, {CUSTOMER_TIE_BREAKERS}"
)

CLAMPED_AMOUNT_PROJECTION = (
    "* REPLACE (if(amount < 0, 0, amount)::DECIMAL(10, 2) AS amount)"
)
IS_MISSING_KEY = "(sale_id IS NULL OR customer_id IS NULL OR sale_date IS NULL)"
IS_COMPLETE = "(product_id IS NOT NULL AND store_id IS NOT NULL AND amount IS NOT NULL)"
HAS_REQUIRED_CUSTOMER_FIELDS = "NOT (customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR registration_date IS NULL)"

EXPORT_CTES = "sales AS (FROM raw_sales), customers AS (FROM raw_customers)"

# Expects the relations "sales" and "customers".
SINGLE_RUN_CTES = f"""
valid_sales AS (FROM sales WHERE NOT {IS_MISSING_KEY} AND discount_applied > 0),
valid_customers AS (FROM customers WHERE {HAS_REQUIRED_CUSTOMER_FIELDS} AND email IS NOT NULL),
cleaned_sales AS (
    SELECT {CLAMPED_AMOUNT_PROJECTION}
    FROM (SELECT {SALE_COLUMNS} FROM valid_sales QUALIFY row_number() OVER (PARTITION BY sale_id {SALE_VERSION_ORDER}) = 1)
),
cleaned_customers AS (
    SELECT {CUSTOMER_COLUMNS} FROM valid_customers QUALIFY row_number() OVER (PARTITION BY customer_id {CUSTOMER_VERSION_ORDER}) = 1
),
complete_sales AS (FROM cleaned_sales WHERE {IS_COMPLETE}),
mart AS (SELECT {MART_ROW_COLUMNS} FROM complete_sales JOIN cleaned_customers USING (customer_id))
"""

WITH_SINGLE_RUN = f"WITH {EXPORT_CTES}, {SINGLE_RUN_CTES}"

CLEANED_SALES = f"{WITH_SINGLE_RUN} SELECT * FROM cleaned_sales"

CLEANED_CUSTOMERS = f"{WITH_SINGLE_RUN} SELECT * FROM cleaned_customers"

_TITLE_CASE = "array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({0}, ' ')], ' ') AS {0}"

STANDARDIZED_CUSTOMERS = f"""
SELECT * REPLACE (
    {_TITLE_CASE.format("first_name")},
    {_TITLE_CASE.format("last_name")},
    coalesce(email, 'unknown@example.invalid') AS email
)
FROM (
    SELECT {CUSTOMER_COLUMNS} FROM raw_customers WHERE {HAS_REQUIRED_CUSTOMER_FIELDS}
    QUALIFY row_number() OVER (PARTITION BY customer_id {CUSTOMER_VERSION_ORDER}) = 1
)
"""

CLEANED_SALES_ANY_DISCOUNT = f"""
{WITH_SINGLE_RUN}
SELECT {CLAMPED_AMOUNT_PROJECTION}, sale_id NOT IN (SELECT sale_id FROM valid_sales) AS lost_by_filter
FROM (SELECT {SALE_COLUMNS} FROM sales WHERE NOT {IS_MISSING_KEY} QUALIFY row_number() OVER (PARTITION BY sale_id {SALE_VERSION_ORDER}) = 1)
"""

REJECTED_SALES = """
SELECT *, concat_ws(
    ',',
    if(sale_id IS NULL, 'sale_id', NULL),
    if(customer_id IS NULL, 'customer_id', NULL),
    if(sale_date IS NULL, 'sale_date', NULL),
    if(coalesce(discount_applied, 0) <= 0, 'discount_applied', NULL)
) AS reasons
FROM raw_sales
WHERE reasons != ''
"""

REJECTED_CUSTOMERS = f"""
{WITH_SINGLE_RUN}
SELECT
    *,
    concat_ws(
        ',',
        if(customer_id IS NULL, 'customer_id', NULL),
        if(first_name IS NULL, 'first_name', NULL),
        if(last_name IS NULL, 'last_name', NULL),
        if(email IS NULL, 'email', NULL),
        if(registration_date IS NULL, 'registration_date', NULL)
    ) AS reasons,
    EXISTS (FROM valid_customers v WHERE v.customer_id = customers.customer_id) AS has_valid_version
FROM customers
WHERE reasons != ''
"""
