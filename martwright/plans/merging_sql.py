"""The results of :mod:`martwright.plans.merging` in DuckDB's SQL, and the run-by-run tables that others build on.

Unlike the library, these take no short cut: each run ranks all rows so far and yields whole tables.
"""

from martwright.plans.cleaning_sql import (
    CLAMPED_AMOUNT_PROJECTION,
    CUSTOMER_COLUMNS,
    EXPORT_CTES,
    IS_COMPLETE,
    MART_ROW_COLUMNS,
    CUSTOMER_VERSION_ORDER,
    SALE_VERSION_ORDER,
    SINGLE_RUN_CTES,
    SALE_COLUMNS,
    WITH_SINGLE_RUN,
)

# Expects "<name>_offers" with run_no, id, offer and is_complete. Yields each id's stored row before and after each run.
_UPSERT_CTES_TEMPLATE = """
{name}_steps AS (
    SELECT run_no, id, offer, is_complete, if(FALSE, offer, NULL) AS was, if(is_complete, offer, NULL) AS kept
    FROM (FROM {name}_offers QUALIFY run_no = min(run_no) OVER (PARTITION BY id))
    UNION ALL
    SELECT o.run_no, o.id, o.offer, o.is_complete, s.kept,
        if(o.is_complete AND (s.kept IS NULL OR o.offer.last_updated > s.kept.last_updated), o.offer, s.kept)
    FROM {name}_steps s JOIN {name}_offers o ON o.id = s.id AND o.run_no = s.run_no + 1
),
{name}_states AS (SELECT run_no, unnest(kept) FROM {name}_steps WHERE kept IS NOT NULL)
"""

RUNS_CTE = """
runs AS (
    SELECT load_time AS run_time, row_number() OVER (ORDER BY load_time) AS run_no
    FROM (SELECT load_time FROM sales UNION SELECT load_time FROM customers)
)
"""

# Expects "runs", "sales_states" and "customers_states".
MART_STATE_CTES = f"""
mart_offers AS (SELECT run_no, {MART_ROW_COLUMNS} FROM sales_states JOIN customers_states USING (run_no, customer_id)),
mart_states AS (
    SELECT runs.run_no, {MART_ROW_COLUMNS} FROM runs JOIN mart_offers o ON o.run_no <= runs.run_no
    QUALIFY row_number() OVER (PARTITION BY runs.run_no, sale_id ORDER BY o.run_no DESC) = 1
),
mart_steps AS (
    SELECT *, lag(kept) OVER (PARTITION BY kept.sale_id ORDER BY run_no) AS was
    FROM (SELECT run_no, struct_pack({MART_ROW_COLUMNS}) AS kept FROM mart_offers)
)
"""

# Expects the relations "sales" and "customers".
INCREMENTAL_CTES = f"""
{SINGLE_RUN_CTES},
{RUNS_CTE},
sales_offers AS MATERIALIZED (
    SELECT run_no, sale_id AS id, struct_pack({SALE_COLUMNS}) AS offer, {IS_COMPLETE} AS is_complete
    FROM (
        SELECT {CLAMPED_AMOUNT_PROJECTION} FROM (
            FROM runs JOIN valid_sales ON load_time <= run_time
            QUALIFY row_number() OVER (PARTITION BY run_no, sale_id {SALE_VERSION_ORDER}) = 1
        )
    )
),
customers_offers AS MATERIALIZED (
    SELECT run_no, customer_id AS id, struct_pack({CUSTOMER_COLUMNS}) AS offer, TRUE AS is_complete
    FROM runs JOIN valid_customers ON load_time <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_no, customer_id {CUSTOMER_VERSION_ORDER}) = 1
),
{_UPSERT_CTES_TEMPLATE.format(name="sales")},
{_UPSERT_CTES_TEMPLATE.format(name="customers")},
{MART_STATE_CTES}
"""

WITH_RUNS = f"WITH RECURSIVE {EXPORT_CTES}, {INCREMENTAL_CTES}"
IS_LAST_RUN = "run_no = (SELECT max(run_no) FROM runs)"

WAREHOUSE_SETUP = f"""
SELECT table_name, replace(names, ' ', '') AS column_names, rows_before::BIGINT AS rows_before,
    if(is_kept, rows_before, 0)::BIGINT AS rows_after
FROM (
    VALUES
        ('raw_sales', '{SALE_COLUMNS}', (SELECT count(*) FROM raw_sales), FALSE),
        ('raw_customers', '{CUSTOMER_COLUMNS}', (SELECT count(*) FROM raw_customers), FALSE),
        ('sales_clean', '{SALE_COLUMNS}', 0, FALSE),
        ('customers_clean', '{CUSTOMER_COLUMNS}', 0, FALSE),
        ('sales_customers_mart', '{MART_ROW_COLUMNS}', 0, FALSE),
        ('file_load_log', 'file_name, load_time', (SELECT count(*) FROM file_load_log), TRUE),
        ('role_region_map', 'role_name, allowed_region', 3, TRUE)
) AS created (table_name, names, rows_before, is_kept)
"""

MART_FULL_BUILD = f"{WITH_SINGLE_RUN} SELECT * FROM mart"

MERGE_SALES_CLEAN = (
    f"{WITH_RUNS} SELECT {SALE_COLUMNS} FROM sales_states WHERE {IS_LAST_RUN}"
)

MERGE_CUSTOMERS_CLEAN = (
    f"{WITH_RUNS} SELECT {CUSTOMER_COLUMNS} FROM customers_states WHERE {IS_LAST_RUN}"
)

MERGE_SALES_MART = (
    f"{WITH_RUNS} SELECT {MART_ROW_COLUMNS} FROM mart_states WHERE {IS_LAST_RUN}"
)

MERGE_LATEST_DELIVERY = f"""
{WITH_SINGLE_RUN},
sides AS (
    SELECT {CLAMPED_AMOUNT_PROJECTION}
    FROM (
        FROM (SELECT {SALE_COLUMNS}, load_time = (SELECT max(load_time) FROM sales) AS is_latest FROM valid_sales)
        QUALIFY row_number() OVER (PARTITION BY is_latest, sale_id {SALE_VERSION_ORDER}) = 1
    )
    WHERE {IS_COMPLETE}
)
SELECT new.* EXCLUDE (is_latest), if(old.sale_id IS NULL, 'insert', 'update') AS action,
    old.last_updated AS previous_updated
FROM (FROM sides WHERE is_latest) new LEFT JOIN (FROM sides WHERE NOT is_latest) old ON new.sale_id = old.sale_id
WHERE old.sale_id IS NULL OR new.last_updated > old.last_updated
"""

STRICT_SALES_MERGE = f"""
{WITH_RUNS},
attempts AS (
    SELECT DISTINCT 0::BIGINT AS run_no, id, if(FALSE, offer, NULL) AS kept, FALSE AS changes, FALSE AS violates
    FROM sales_offers
    UNION ALL
    SELECT run_no, id, if(changes AND NOT bool_or(violates) OVER (), offer, kept), changes, violates
    FROM (
        SELECT runs.run_no, a.id, a.kept, o.offer,
            o.id IS NOT NULL AND (a.kept IS NULL OR o.offer.last_updated > a.kept.last_updated) IS TRUE AS changes,
            (NOT o.is_complete AND (a.kept IS NULL OR o.offer.last_updated > a.kept.last_updated)) IS TRUE AS violates
        FROM attempts a
        JOIN runs ON runs.run_no = a.run_no + 1
        LEFT JOIN sales_offers o ON o.id = a.id AND o.run_no = runs.run_no
    )
)
SELECT run_time AS load_time, count(*) FILTER (changes) AS change_rows, count(*) FILTER (violates) AS violating_rows,
    if(bool_or(violates), 'failed', 'committed') AS status, count(kept) AS total_rows
FROM runs LEFT JOIN attempts USING (run_no)
WHERE run_time IN (SELECT load_time FROM sales)
GROUP BY run_time
"""

MERGE_STATISTICS = f"""
{WITH_RUNS},
sources AS (
    SELECT 'sales_clean' AS table_name, run_no, was IS NULL AS is_new, kept IS DISTINCT FROM was AS is_written,
        (NOT is_complete AND (was IS NULL OR offer.last_updated > was.last_updated)) IS TRUE AS is_refused
    FROM sales_steps
    UNION ALL SELECT 'customers_clean', run_no, was IS NULL, kept IS DISTINCT FROM was, FALSE FROM customers_steps
    UNION ALL SELECT 'sales_customers_mart', run_no, was IS NULL, kept IS DISTINCT FROM was, FALSE FROM mart_steps
),
counts AS (
    SELECT run_time AS load_time, table_name,
        count(*) FILTER (is_written AND is_new) AS inserted,
        count(*) FILTER (is_written AND NOT is_new) AS updated,
        count(*) FILTER (is_refused) AS refused,
        count(*) FILTER (NOT is_written AND NOT is_refused) AS unchanged
    FROM (SELECT *, unnest(['sales_clean', 'customers_clean', 'sales_customers_mart']) AS table_name FROM runs)
    LEFT JOIN sources USING (run_no, table_name)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY table_name ORDER BY load_time))::BIGINT AS total_count FROM counts
"""

LAYER_COUNTS_OVER_TIME = f"""
{WITH_RUNS}
SELECT
    run_time AS as_of,
    (SELECT count(*) FROM sales WHERE load_time <= run_time) AS raw_sales_rows,
    (SELECT count(*) FROM customers WHERE load_time <= run_time) AS raw_customers_rows,
    (SELECT count(*) FROM sales_states s WHERE s.run_no = runs.run_no) AS sales_clean_rows,
    (SELECT count(*) FROM customers_states s WHERE s.run_no = runs.run_no) AS customers_clean_rows,
    (SELECT count(*) FROM mart_states s WHERE s.run_no = runs.run_no) AS mart_rows
FROM runs
"""

STALE_MART_ROWS = f"""
{WITH_RUNS}
SELECT sale_id, m.customer_id AS mart_customer_id, m.last_name AS mart_last_name, m.region AS mart_region,
    s.customer_id AS clean_customer_id, s.region AS clean_region
FROM mart_states m JOIN sales_states s USING (run_no, sale_id)
WHERE {IS_LAST_RUN} AND s.customer_id NOT IN (SELECT customer_id FROM customers_states)
"""

REBUILD_DRIFT = f"""
{WITH_RUNS}
SELECT id AS sale_id,
    CASE WHEN rebuilt IS NULL THEN 'refused' WHEN rebuilt.last_updated IS NULL THEN 'undated' ELSE 'tie' END AS cause,
    kept.last_updated AS stored_updated, rebuilt.last_updated AS rebuilt_updated
FROM sales_steps LEFT JOIN (SELECT sale_id AS id, struct_pack({SALE_COLUMNS}) AS rebuilt FROM complete_sales) USING (id)
WHERE {IS_LAST_RUN} AND kept IS NOT NULL AND kept IS DISTINCT FROM rebuilt
"""

REFUSED_SALES = f"""
{WITH_RUNS},
leaders AS (
    SELECT run_no, run_time, sale_id AS id, struct_pack({SALE_COLUMNS}) AS delivered
    FROM runs JOIN valid_sales ON load_time <= run_time
    QUALIFY row_number() OVER (PARTITION BY run_no, sale_id {SALE_VERSION_ORDER}) = 1
),
steps AS (
    SELECT *, lag(delivered) OVER (PARTITION BY id ORDER BY run_no) AS delivered_before,
        min(run_time) FILTER (kept IS DISTINCT FROM was) OVER (PARTITION BY id ORDER BY run_no DESC) AS resolved_at
    FROM sales_steps JOIN leaders USING (run_no, id)
)
SELECT id AS sale_id, run_time AS held_at,
    CASE WHEN NOT is_complete AND (was IS NULL OR offer.last_updated > was.last_updated) THEN 'refused'
         WHEN offer.last_updated IS NULL AND was.last_updated IS NOT NULL THEN 'blocked' END AS action,
    concat_ws(
        ',',
        if(offer.product_id IS NULL, 'product_id', NULL),
        if(offer.store_id IS NULL, 'store_id', NULL),
        if(offer.amount IS NULL, 'amount', NULL),
        if(offer.last_updated IS NULL, 'last_updated', NULL)
    ) AS reasons,
    offer.last_updated AS last_updated, resolved_at
FROM steps
WHERE action IS NOT NULL AND delivered IS DISTINCT FROM delivered_before
"""

MART_WAIT_TIMES = f"""
{WITH_RUNS}
SELECT cleaned_at, entered_at, count(*) AS sale_count
FROM (SELECT sale_id, min(run_time) AS cleaned_at FROM sales_states JOIN runs USING (run_no) GROUP BY ALL)
LEFT JOIN (SELECT sale_id, min(run_time) AS entered_at FROM mart_states JOIN runs USING (run_no) GROUP BY ALL)
    USING (sale_id)
GROUP BY ALL
"""
