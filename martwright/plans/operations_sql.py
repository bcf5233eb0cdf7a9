"""The results of :mod:`martwright.plans.operations` in DuckDB's SQL."""

from martwright.plans.cleaning_sql import (
    CLAMPED_AMOUNT_PROJECTION,
    CUSTOMER_COLUMNS,
    IS_COMPLETE,
    IS_MISSING_KEY,
    MART_ROW_COLUMNS,
    SALE_VERSION_ORDER,
    SALE_COLUMNS,
    STANDARDIZED_CUSTOMERS,
)
from martwright.plans.loading_sql import CSV_HEADER_DRIFT, build_file_parsing_ctes
from martwright.plans.merging_sql import IS_LAST_RUN, INCREMENTAL_CTES, WITH_RUNS

# Run 1 is the initial load. Each later run reads its own landing folder snapshot, with file names prefixed by run_no.
SCHEDULED_RUN_LOG = f"""
WITH RECURSIVE schedule AS (
    SELECT range AS run_no, make_timestamp(2025, range + 2, 1, 6, 0, 0) AS run_time FROM range(2, 6)
),
seen AS (
    SELECT upload_id, run_no || file_name AS file_name, landed_at, csv_text
    FROM landing_files JOIN schedule ON landed_at <= run_time
),
{build_file_parsing_ctes(journal="seen")},
loads AS (
    SELECT min(file_name) AS file_name, min(file_name)[1]::BIGINT AS run_no
    FROM files JOIN tallies USING (file_name)
    WHERE target_table IS NOT NULL AND bad = 0 AND file_name[2:] NOT IN (SELECT file_name FROM file_load_log)
    GROUP BY files.file_name[2:]
),
new_sales AS (SELECT {SALE_COLUMNS}, 1 AS run_no FROM raw_sales
    UNION ALL SELECT {SALE_COLUMNS}, run_no FROM sales_lines JOIN loads USING (file_name)),
new_customers AS (SELECT {CUSTOMER_COLUMNS}, 1 AS run_no FROM raw_customers
    UNION ALL SELECT {CUSTOMER_COLUMNS}, run_no FROM customers_lines JOIN loads USING (file_name)),
sales AS (SELECT {SALE_COLUMNS}, run_no AS load_time FROM new_sales
    UNION ALL BY NAME SELECT range AS load_time FROM range(1, 6)),
customers AS (SELECT {CUSTOMER_COLUMNS}, run_no AS load_time FROM new_customers),
{INCREMENTAL_CTES},
writes AS (
    SELECT 'raw_sales' AS name, run_no, TRUE AS is_new FROM new_sales
    UNION ALL SELECT 'raw_customers', run_no, TRUE FROM new_customers
    UNION ALL SELECT 'file_load_log', 1, TRUE FROM file_load_log
    UNION ALL SELECT 'file_load_log', run_no, TRUE FROM loads
    UNION ALL SELECT 'sales_clean', run_no, was IS NULL FROM sales_steps WHERE was IS DISTINCT FROM kept
    UNION ALL SELECT 'customers_clean', run_no, was IS NULL FROM customers_steps WHERE was IS DISTINCT FROM kept
    UNION ALL SELECT 'sales_customers_mart', run_no, was IS NULL FROM mart_steps WHERE was IS DISTINCT FROM kept
),
entries AS (
    SELECT *, unnest([
        'raw_sales', 'raw_customers', 'file_load_log', 'sales_clean', 'customers_clean', 'sales_customers_mart'
    ]) AS table_name
    FROM schedule
)
SELECT run_time, table_name,
    count(*) FILTER (is_new AND writes.run_no = entries.run_no) AS inserted,
    count(*) FILTER (NOT is_new AND writes.run_no = entries.run_no) AS updated,
    count(*) FILTER (is_new) AS total_count
FROM entries LEFT JOIN writes ON name = table_name AND writes.run_no <= entries.run_no
GROUP BY run_time, table_name
"""

DOCUMENTED_MAIN_JOB = f"""
WITH {build_file_parsing_ctes()},
newest AS (FROM loaded_sales WHERE NOT {IS_MISSING_KEY} QUALIFY row_number() OVER (PARTITION BY sale_id {SALE_VERSION_ORDER}) = 1),
customers AS ({STANDARDIZED_CUSTOMERS.replace("raw_customers", "loaded_customers")})
SELECT {MART_ROW_COLUMNS}, email FROM (SELECT {CLAMPED_AMOUNT_PROJECTION} FROM newest WHERE {IS_COMPLETE}) JOIN customers USING (customer_id)
"""

LANDING_FOLDER_DRY_RUN = f"""
WITH {build_file_parsing_ctes()},
checked AS (
    SELECT file_name, verdict AS header_verdict, good + bad AS data_lines, bad AS bad_lines
    FROM ({CSV_HEADER_DRIFT}) JOIN tallies USING (file_name)
),
firsts AS (
    SELECT file_name, min(line_no) AS first_bad_line, arg_min(problem, line_no) AS first_problem
    FROM lines WHERE problem IS NOT NULL GROUP BY ALL
)
SELECT file_name, strlen(csv_text) AS size_bytes, md5(csv_text) AS md5, target_table,
    header_verdict, data_lines, bad_lines, first_bad_line, first_problem,
    target_table IS NOT NULL AND NOT is_logged AND bad_lines = 0 AS would_load
FROM files LEFT JOIN checked USING (file_name) LEFT JOIN firsts USING (file_name)
WHERE is_csv
"""

_AS_OF_TEMPLATE = (
    "run_no = (SELECT max(run_no) FROM runs WHERE run_time <= '2025-03-20 {}:00')"
)
_SALES_TOTALS = "count(*), sum(discount_applied), max(last_updated)"
_CUSTOMERS_TOTALS = "count(*), NULL, max(last_updated)"

CHECK_REOPENED_WAREHOUSE = f"""
{WITH_RUNS},
roles AS (
    SELECT role_name FROM role_region_map WHERE role_name IS NOT NULL UNION SELECT unnest(['ACCOUNTADMIN', 'VISITOR'])
),
seen AS (
    SELECT role_name, sale_id, discount_applied FROM roles, mart_states
    WHERE {IS_LAST_RUN} AND (
        role_name = 'ACCOUNTADMIN'
        OR EXISTS (FROM role_region_map map WHERE map.role_name = roles.role_name AND allowed_region = region)
    )
),
layers (object_name, row_count, discounts, newest) AS (
    SELECT * FROM (
        SELECT 'raw_sales', {_SALES_TOTALS} FROM sales
        UNION ALL SELECT 'cleaned_sales', {_SALES_TOTALS} FROM cleaned_sales
        UNION ALL SELECT 'sales_clean', {_SALES_TOTALS} FROM sales_states WHERE {IS_LAST_RUN}
        UNION ALL SELECT 'sales_clean_past', {_SALES_TOTALS} FROM sales_states WHERE {_AS_OF_TEMPLATE.format("11:50")}
        UNION ALL SELECT 'raw_customers', {_CUSTOMERS_TOTALS} FROM customers
        UNION ALL SELECT 'cleaned_customers', {_CUSTOMERS_TOTALS} FROM cleaned_customers
        UNION ALL SELECT 'customers_clean', {_CUSTOMERS_TOTALS} FROM customers_states WHERE {IS_LAST_RUN}
    )
)
SELECT 'ACCOUNTADMIN' AS role_name, object_name, row_count, discounts::DECIMAL(20, 2) AS discount_sum,
    newest AS newest_updated
FROM layers
UNION ALL
SELECT role_name, unnest(['sales_customers_mart', 'secure_sales_mart']), row_count, discounts::DECIMAL(20, 2), NULL
FROM (
    SELECT role_name, count(sale_id) AS row_count, sum(discount_applied) AS discounts
    FROM roles LEFT JOIN seen USING (role_name) GROUP BY ALL
)
"""

_CATCH_UP_CTES_TEMPLATE = f"""
{{name}}_clone AS (SELECT {{columns}} FROM {{name}}_states WHERE {_AS_OF_TEMPLATE.format("11:00")}),
{{name}}_written AS (
    SELECT new.* FROM {{offers}} new LEFT JOIN {{name}}_clone old ON new.{{key}} = old.{{key}}
    WHERE old.{{key}} IS NULL OR new.last_updated > old.last_updated
),
{{name}}_recovered AS (
    SELECT *, TRUE AS is_written FROM {{name}}_written
    UNION ALL SELECT *, FALSE FROM {{name}}_clone ANTI JOIN {{name}}_written USING ({{key}})
)
"""

RECOVER_FROM_CLONES = f"""
{WITH_RUNS},
{_CATCH_UP_CTES_TEMPLATE.format(name="sales", columns=SALE_COLUMNS, offers="complete_sales", key="sale_id")},
{_CATCH_UP_CTES_TEMPLATE.format(name="customers", columns=CUSTOMER_COLUMNS, offers="cleaned_customers", key="customer_id")}
SELECT {MART_ROW_COLUMNS}, s.is_written OR c.is_written AS caught_up
FROM sales_recovered s JOIN customers_recovered c USING (customer_id)
"""
