"""The results of :mod:`martwright.plans.loading` in DuckDB's SQL, and the file parsing that others build on."""

from martwright.plans.cleaning_sql import (
    CUSTOMER_COLUMNS,
    MART_ROW_COLUMNS,
    SINGLE_RUN_CTES,
    SALE_COLUMNS,
)
from martwright.plans.merging_sql import IS_LAST_RUN, INCREMENTAL_CTES

_ID_FORMAT = ("-?[0-9]+", "BIGINT")
_AMOUNT_FORMAT = ("-?[0-9]+([.][0-9]+)?", "DECIMAL(10, 2)")
_DISCOUNT_FORMAT = ("-?[0-9]+([.][0-9]+)?", "DECIMAL(5, 2)")
_DATE_FORMAT = ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
_TIMESTAMP_FORMAT = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "TIMESTAMP",
)
_TEXT_FORMAT = ("(?s).*", "VARCHAR")


def _typed_lines_sql(table: str, columns: str, *formats: tuple[str, str]) -> str:
    fields = [
        (f"fields[{i}]", name, *field_format)
        for i, (name, field_format) in enumerate(zip(columns.split(", "), formats), 1)
    ]
    cast_exprs = (
        f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {sql_type}), NULL) AS {name}"
        for field_expr, name, pattern, sql_type in fields
    )
    error_cases = (
        f"WHEN {field_expr} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for field_expr, name, _, _ in fields
    )
    return f"""
        SELECT *, CASE WHEN len(fields) != {len(fields)} THEN 'field_count' {" ".join(error_cases)} END AS problem
        FROM (SELECT *, {", ".join(cast_exprs)} FROM split_lines WHERE target_table = '{table}')"""


_SALES_LINES = _typed_lines_sql(
    "raw_sales",
    SALE_COLUMNS,
    _ID_FORMAT,
    _ID_FORMAT,
    _ID_FORMAT,
    _ID_FORMAT,
    _DATE_FORMAT,
    _AMOUNT_FORMAT,
    _DISCOUNT_FORMAT,
    _TEXT_FORMAT,
    _TEXT_FORMAT,
    _TIMESTAMP_FORMAT,
)
_CUSTOMERS_LINES = _typed_lines_sql(
    "raw_customers",
    CUSTOMER_COLUMNS,
    _ID_FORMAT,
    _TEXT_FORMAT,
    _TEXT_FORMAT,
    _TEXT_FORMAT,
    _DATE_FORMAT,
    _TEXT_FORMAT,
    _TIMESTAMP_FORMAT,
)

_PLAIN_FIELDS = (
    "[nullif(nullif(field, ''), 'NULL') FOR field IN string_split(line_text, ',')]"
)

_QUOTED_FIELD = '("([^"]|"")*"|[^",][^,]*|),'
_QUOTED_FIELDS = f"""
if(
    regexp_full_match(line_text || ',', '({_QUOTED_FIELD})*'),
    [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(nullif(field, ''), 'NULL'))
        FOR field IN regexp_extract_all(line_text || ',', '{_QUOTED_FIELD}', 1)
    ],
    []
)"""


def build_file_parsing_ctes(
    counting_upload: str = "landed_at DESC, upload_id DESC",
    fields: str = _PLAIN_FIELDS,
    journal: str = "landing_files",
) -> str:
    """Build the CTEs that parse uploads into the rows appended when new files are loaded."""
    return rf"""
    uploads AS (
        SELECT *,
            file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AS is_csv,
            CASE WHEN NOT is_csv THEN NULL
                 WHEN file_name ILIKE '%sales%' THEN 'raw_sales'
                 WHEN file_name ILIKE '%customers%' THEN 'raw_customers' END AS target_table,
            file_name IN (SELECT file_name FROM file_load_log) AS is_logged,
            row_number() OVER (PARTITION BY file_name ORDER BY {counting_upload}) = 1 AS counts
        FROM {journal}
    ),
    files AS (FROM uploads WHERE counts),
    split_lines AS MATERIALIZED (
        SELECT *, {fields} AS fields
        FROM (
            SELECT file_name, target_table, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line_text
            FROM (SELECT file_name, target_table, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM files)
        )
        WHERE line_no > 1 AND line_text != ''
    ),
    sales_lines AS ({_SALES_LINES}),
    customers_lines AS ({_CUSTOMERS_LINES}),
    lines AS (FROM sales_lines UNION ALL BY NAME FROM customers_lines),
    tallies AS (
        SELECT files.file_name, count(line_no) - count(problem) AS good, count(problem) AS bad
        FROM files LEFT JOIN lines USING (file_name)
        GROUP BY ALL
    ),
    outcomes AS (
        SELECT *,
            CASE WHEN NOT is_csv THEN 'ignored'
                 WHEN target_table IS NULL THEN 'unrouted'
                 WHEN is_logged THEN 'already_loaded'
                 WHEN NOT counts THEN 'seen_before'
                 WHEN bad > 0 THEN 'failed'
                 ELSE 'loaded' END AS status,
            if(status = 'loaded', good, 0) AS rows_loaded
        FROM uploads JOIN tallies USING (file_name)
    ),
    loaded_files AS (SELECT file_name, landed_at FROM outcomes WHERE status = 'loaded'),
    loaded_sales AS (SELECT {SALE_COLUMNS}, file_name, landed_at FROM sales_lines JOIN loaded_files USING (file_name)),
    loaded_customers AS (
        SELECT {CUSTOMER_COLUMNS}, file_name, landed_at FROM customers_lines JOIN loaded_files USING (file_name)
    )
    """


_WITH_FILES = f"WITH {build_file_parsing_ctes()}"
_WITH_LOADED_RUN = f"""
{_WITH_FILES}, sales AS (FROM loaded_sales), customers AS (FROM loaded_customers), {SINGLE_RUN_CTES}
"""

FILES_TO_MART = f"{_WITH_LOADED_RUN} SELECT * FROM mart"

FILES_TO_MART_RESTART = f"""
{_WITH_LOADED_RUN} SELECT *, sale_id IN (SELECT sale_id FROM mart) AS in_mart FROM complete_sales
"""

FILES_TO_MART_NEXT_RUN = f"""
WITH RECURSIVE {build_file_parsing_ctes()},
sales AS (SELECT {SALE_COLUMNS}, 1 AS load_time FROM raw_sales UNION ALL SELECT {SALE_COLUMNS}, 2 FROM loaded_sales),
customers AS (
    SELECT {CUSTOMER_COLUMNS}, 1 AS load_time FROM raw_customers UNION ALL SELECT {CUSTOMER_COLUMNS}, 2 FROM loaded_customers
),
{INCREMENTAL_CTES},
first_mart AS (
    SELECT sale_id, struct_pack({MART_ROW_COLUMNS}) AS was FROM mart_states JOIN runs USING (run_no) WHERE run_time = 1
)
SELECT {MART_ROW_COLUMNS},
    CASE WHEN was IS NULL THEN 'inserted'
         WHEN was IS DISTINCT FROM struct_pack({MART_ROW_COLUMNS}) THEN 'updated'
         ELSE 'unchanged' END AS change
FROM mart_states LEFT JOIN first_mart USING (sale_id)
WHERE {IS_LAST_RUN}
"""

INGEST_LANDING_FILES = f"""
{_WITH_FILES}
SELECT file_name, status, target_table, rows_loaded,
    if(status = 'loaded', TIMESTAMP '2025-07-01 06:00:00', last_entry) AS logged_at
FROM outcomes
LEFT JOIN (SELECT file_name, max(load_time) AS last_entry FROM file_load_log GROUP BY ALL) USING (file_name)
WHERE counts
"""

LOAD_RAW_SALES = f"{_WITH_FILES} SELECT {SALE_COLUMNS}, file_name FROM loaded_sales"

LOAD_RAW_CUSTOMERS = (
    f"{_WITH_FILES} SELECT {CUSTOMER_COLUMNS}, file_name FROM loaded_customers"
)

LOAD_CUSTOMERS_QUOTED = f"WITH {build_file_parsing_ctes(fields=_QUOTED_FIELDS)} SELECT {CUSTOMER_COLUMNS}, file_name FROM loaded_customers"

LOAD_SALES_SKIP_BAD_LINES = f"""
{_WITH_FILES}
SELECT file_name, CASE WHEN bad = 0 THEN 'loaded' WHEN good = 0 THEN 'failed' ELSE 'partial' END AS status,
    good AS rows_loaded, bad AS rows_rejected, coalesce(total, 0)::DECIMAL(20, 2) AS amount_sum
FROM files
JOIN tallies USING (file_name)
LEFT JOIN (SELECT file_name, sum(amount) AS total FROM sales_lines WHERE problem IS NULL GROUP BY ALL) USING (file_name)
WHERE target_table = 'raw_sales' AND NOT is_logged
"""

LOAD_GZIP_FILES = f"""
{_WITH_FILES}
SELECT file_name || '.gz' AS staged_name, count(line_no) AS row_count, sum(amount)::DECIMAL(20, 2) AS amount_sum,
    min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM files LEFT JOIN sales_lines USING (file_name, target_table)
WHERE target_table = 'raw_sales'
GROUP BY file_name
HAVING count(problem) = 0
"""

RELOAD_CHANGED_FILES = f"""
{_WITH_FILES},
stored AS (
    SELECT file_name, 'raw_sales' AS target_table, count(*) AS rows_before FROM raw_sales GROUP BY ALL
    UNION ALL SELECT file_name, 'raw_customers', count(*) FROM raw_customers GROUP BY ALL
)
SELECT file_name, target_table, if(bad = 0, 'reloaded', 'failed') AS status, if(bad = 0, good, 0) AS rows_appended,
    coalesce(rows_before, 0) + rows_appended AS rows_after
FROM files JOIN tallies USING (file_name) LEFT JOIN stored USING (file_name, target_table)
WHERE target_table IS NOT NULL
    AND landed_at > (SELECT max(load_time) FROM file_load_log entry WHERE entry.file_name = files.file_name)
"""

LIST_LANDING_FILES = f"""
{_WITH_FILES}
SELECT file_name, landed_at, strlen(csv_text) AS size_bytes, md5(csv_text) AS md5, target_table,
    target_table IS NOT NULL AND NOT is_logged AS pending
FROM files
WHERE is_csv
"""

MALFORMED_CSV_LINES = f"""
{_WITH_FILES} SELECT file_name, line_no, problem, line_text FROM lines WHERE problem IS NOT NULL
"""

CSV_HEADER_DRIFT = rf"""
{_WITH_FILES},
headers AS (
    SELECT file_name, csv_text = '' AS is_empty,
        string_split(if(target_table = 'raw_sales', '{SALE_COLUMNS}', '{CUSTOMER_COLUMNS}'), ', ') AS expected,
        regexp_replace(regexp_split_to_array(csv_text, '\r?\n')[1], '^' || chr(65279), '') AS first_line,
        if(is_empty, [], [trim(lower(name), ' ') FOR name IN string_split(first_line, ',')]) AS names
    FROM files
    WHERE target_table IS NOT NULL
)
SELECT file_name, len(names)::INTEGER AS header_fields,
    len([name FOR name IN expected IF NOT list_contains(names, name)])::INTEGER AS missing_columns,
    CASE WHEN is_empty THEN 'empty'
         WHEN names = expected THEN 'match'
         WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
         ELSE 'different' END AS verdict
FROM headers
"""

RESENT_FILES = """
SELECT upload_id, file_name,
    CASE WHEN previous_text IS NOT NULL THEN if(previous_text = csv_text, 'repeat', 'changed')
         ELSE if(first_upload_id = upload_id, 'new', 'copy') END AS kind,
    first_upload_id
FROM (
    SELECT *,
        lag(csv_text) OVER (PARTITION BY file_name ORDER BY landed_at, upload_id) AS previous_text,
        first_value(upload_id) OVER (PARTITION BY csv_text ORDER BY landed_at, upload_id) AS first_upload_id
    FROM landing_files
)
"""

LOAD_LOG_RECONCILIATION = """
WITH stored AS (
    SELECT file_name, count(*) AS row_count, count(DISTINCT load_time) AS run_count
    FROM (SELECT file_name, load_time FROM raw_sales UNION ALL SELECT file_name, load_time FROM raw_customers)
    GROUP BY ALL
),
logged AS (SELECT file_name, count(*) AS entry_count FROM file_load_log GROUP BY ALL)
SELECT file_name, coalesce(row_count, 0) AS raw_rows, coalesce(run_count, 0) AS raw_runs,
    coalesce(entry_count, 0) AS log_entries,
    CASE WHEN entry_count IS NULL THEN 'not_logged'
         WHEN row_count IS NULL THEN 'no_rows'
         WHEN run_count > 1 THEN 'loaded_again'
         WHEN entry_count > 1 THEN 'logged_again'
         ELSE 'ok' END AS finding
FROM stored FULL JOIN logged USING (file_name)
"""
