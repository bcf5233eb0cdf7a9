"""Strict parsing of CSV lines into typed values.

Spark's CSV reader is too permissive for a load that must reject malformed files: it accepts ``1e3`` as
an amount and ``2025-1-2`` as a date, and it drops whitespace-only lines. These expressions validate
each field's format before casting it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
NULL_TOKENS = ("NULL", "")

# Regex that a field must match for each SQL type. Year 0000 is invalid.
TYPE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "DECIMAL": r"-?\d+(\.\d+)?",
    "DATE": r"(?!0000)\d{4}-\d\d-\d\d",
    "TIMESTAMP_NTZ": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def split_plain(line_col: str, delimiter: str) -> Column:
    """Split a line on every delimiter, without quote handling."""
    return F.split(line_col, re.escape(delimiter), -1)


def split_quoted(line_col: str, delimiter: str) -> Column:
    """Split a line into fields, preserving quotes. Return null for an unclosed quote or text after a closing quote."""
    escaped_sep = re.escape(delimiter)
    field_pattern = (
        rf'\G("(?:[^"]++|"")*+"|[^"{escaped_sep}][^{escaped_sep}]*+|){escaped_sep}'
    )
    fields = F.regexp_extract_all(
        F.concat(line_col, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    return F.when(F.array_join(fields, delimiter) == F.col(line_col), fields)


def extract_field(fields_col: str, position: int, quoted: bool) -> Column:
    """Extract the field at ``position``, mapping null tokens to null and unquoting it if ``quoted`` is set."""
    field = f"get({fields_col}, {position})"
    unquoted = f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
    return F.expr(
        f"IF({field} IN {NULL_TOKENS}, NULL, {unquoted if quoted else field})"
    )


def parse_typed_value(col_name: str, sql_type: str) -> Column:
    """Cast a string column to ``sql_type``, returning null for malformed or out-of-range values."""
    if sql_type == "STRING":
        return F.col(col_name)
    pattern = TYPE_PATTERNS[sql_type.partition("(")[0]]
    return F.expr(
        rf"IF({col_name} RLIKE r'\A{pattern}\z', try_cast({col_name} AS {sql_type}), NULL)"
    )
