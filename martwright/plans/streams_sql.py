"""The final results of :mod:`martwright.plans.streams` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import (
    CLAMPED_AMOUNT_PROJECTION,
    CUSTOMER_COLUMNS,
    CUSTOMER_TIE_BREAKERS,
    EXPORT_CTES,
    IS_COMPLETE,
    IS_MISSING_KEY,
    MART_ROW_COLUMNS,
    SINGLE_RUN_CTES,
    SALE_COLUMNS,
    SALE_TIE_BREAKERS,
)
from martwright.plans.loading_sql import build_file_parsing_ctes
from martwright.plans.merging_sql import IS_LAST_RUN, MART_STATE_CTES, RUNS_CTE

# Expects the relations "sales" and "customers".
_STREAMING_CTES = f"""
{SINGLE_RUN_CTES},
{RUNS_CTE},
sales_states AS (
    SELECT {CLAMPED_AMOUNT_PROJECTION} FROM (
        SELECT run_no, {SALE_COLUMNS} FROM runs JOIN valid_sales ON load_time <= run_time
        WHERE {IS_COMPLETE} AND last_updated IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_no, sale_id ORDER BY last_updated DESC, load_time, {SALE_TIE_BREAKERS}) = 1
    )
),
customers_states AS (
    SELECT run_no, {CUSTOMER_COLUMNS} FROM runs JOIN valid_customers ON load_time <= run_time
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, customer_id ORDER BY last_updated DESC, load_time, {CUSTOMER_TIE_BREAKERS}
    ) = 1
),
{MART_STATE_CTES}
"""

_WITH_STREAMS = f"WITH {EXPORT_CTES}, {_STREAMING_CTES}"
_WITH_FIRST_UPLOADS = (
    f"WITH {build_file_parsing_ctes(counting_upload='landed_at, upload_id')}"
)
_BATCH_LOAD_TIME = "if(landed_at < TIMESTAMP '2025-05-01', 1, 2) AS load_time"

STREAM_SALES_UPSERT = (
    f"{_WITH_STREAMS} SELECT {SALE_COLUMNS} FROM sales_states WHERE {IS_LAST_RUN}"
)

STREAM_CUSTOMERS_UPSERT = f"{_WITH_STREAMS} SELECT {CUSTOMER_COLUMNS} FROM customers_states WHERE {IS_LAST_RUN}"

STREAM_MART_REFRESH = (
    f"{_WITH_STREAMS} SELECT {MART_ROW_COLUMNS} FROM mart_states WHERE {IS_LAST_RUN}"
)

STREAM_DROP_REDELIVERED = f"SELECT {SALE_COLUMNS}, min(load_time) AS first_load_time FROM raw_sales GROUP BY ALL"

STREAM_QUALITY_WINDOWS = f"""
SELECT last_updated::DATE AS day, data_source, count(*) AS row_count,
    count(*) FILTER ({IS_MISSING_KEY}) AS missing_key_rows,
    count(*) FILTER (coalesce(discount_applied, 0) <= 0) AS no_discount_rows,
    count(*) FILTER (amount < 0) AS negative_amount_rows
FROM raw_sales
GROUP BY ALL
"""

STREAM_REGION_REVENUE = f"""
SELECT region, sale_date, count(*) AS sale_count, sum(amount)::DECIMAL(20, 2) AS revenue
FROM ({STREAM_SALES_UPSERT})
GROUP BY ALL
"""

STREAM_FILE_INGEST = f"{_WITH_FIRST_UPLOADS} SELECT upload_id, file_name, status, rows_loaded FROM outcomes"

STREAM_FILES_TO_MART = f"""
{_WITH_FIRST_UPLOADS},
sales AS (SELECT *, {_BATCH_LOAD_TIME} FROM loaded_sales),
customers AS (SELECT *, {_BATCH_LOAD_TIME} FROM loaded_customers),
{_STREAMING_CTES}
SELECT {MART_ROW_COLUMNS} FROM mart_states WHERE {IS_LAST_RUN}
"""
