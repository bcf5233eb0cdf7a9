"""Entry points that run the jobs and reports on an export. Each takes ``(spark, folder)`` and returns a DataFrame.

The export is never modified. Plans that write use a new warehouse in the shared scratch
space, so they are a safe way to dry-run a job or audit a batch. Only ``warehouse_setup`` and
``secure_sales_mart`` change session state: they replace its mart views and unset its role.

Each module has a companion ``<module>_sql`` with straightforward reference queries in DuckDB SQL.
The tests compare the plans against those queries; the library itself never runs them.
"""
