"""Column expressions shared by cleaning, merging and auditing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def clamp_negative(col_name: str, sql_type: str) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.expr(f"CAST(IF({col_name} < 0, 0, {col_name}) AS {sql_type})")


def title_case(col_name: str) -> Column:
    """Convert each space-separated word to title case. Hyphens are not word boundaries."""
    return F.expr(
        f"array_join(transform(split({col_name}, ' '), w -> upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "TRUE")


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions that a row satisfies, in mapping order."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"IF({condition}, '{name}', NULL)")
            for name, condition in conditions.items()
        ),
    )


def changed_columns(columns: Iterable[str], previous_col: str) -> Column:
    """Return the comma-separated names of columns that differ from the struct ``previous_col`` (null-safe)."""
    return concat_matching_names(
        {name: f"{name} IS DISTINCT FROM {previous_col}.{name}" for name in columns}
    )


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def count_where(condition: str) -> Column:
    """Count the rows that satisfy a SQL condition."""
    return F.expr(f"count_if({condition})")


def with_pushdown_barrier(value: Column | str) -> Column:
    """Wrap a value in a generator to block predicate pushdown, which would re-evaluate it for every reference."""
    return F.explode(F.array(value))
