"""Parse CSV lines into typed rows, recording an error reason for each malformed line.

Fields map to the declared columns by position and are not trimmed. The first line of each file is
always skipped as a header, and empty lines are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.csv_fields import (
    extract_field,
    split_plain,
    split_quoted,
    parse_typed_value,
)
from martwright.functions.scalars import with_pushdown_barrier
from martwright.operators.joins import lookup_join

IS_DATA_LINE = "line_no > 1 AND line_text != ''"


@dataclass(frozen=True)
class CsvFormat:
    """Options for splitting a line into fields. Double quotes are literal characters unless ``quoted`` is set."""

    delimiter: str = ","
    quoted: bool = False


PLAIN_CSV = CsvFormat()
QUOTED_CSV = CsvFormat(quoted=True)


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Parse ``line_text`` into the declared ``columns`` and add a ``problem`` column.

    ``problem`` is null for a valid line. Otherwise it is ``quoting``, ``field_count`` or the name of
    the first column whose field cannot be parsed as its declared type.
    """
    split_line = split_quoted if csv_format.quoted else split_plain
    tokenized_lines = lines.withColumn(
        "_fields", with_pushdown_barrier(split_line("line_text", csv_format.delimiter))
    )
    raw_fields = {
        f"_{name}": extract_field("_fields", position, csv_format.quoted)
        for position, name in enumerate(columns)
    }
    typed_fields = {
        name: parse_typed_value(f"_{name}", sql_type)
        for name, sql_type in columns.items()
    }
    error_checks = {
        "quoting": "_fields IS NULL",
        "field_count": f"size(_fields) != {len(columns)}",
        **{
            name: f"_{name} IS NOT NULL AND {name} IS NULL"
            for name in columns
            if columns[name] != "STRING"
        },
    }
    error_sql = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in error_checks.items()
        )
        + " END AS problem"
    )
    return (
        tokenized_lines.withColumns(raw_fields)
        .withColumns(typed_fields)
        .selectExpr(*lines.columns, *columns, error_sql)
    )


def aggregate_block_stats(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines to one row per file block. Only the aggregates are shuffled, never the lines.

    ``line_shift`` is the offset from a block's line ids to line numbers. ``good_lines`` and ``bad_lines``
    count the valid and malformed data lines of the whole file.
    """

    def count_data_lines_sql(condition: str) -> str:
        predicate = f"line_text != '' AND {condition}"
        includes_header = (
            f"block_start = 0 AND min(IF({predicate}, line_id, NULL)) = min(line_id)"
        )
        return f"count_if({predicate}) - IF({includes_header}, 1, 0)"

    blocks = parsed_lines.groupBy("file_name", "block_start").agg(
        F.count("*").alias("lines"),
        F.max("line_id").alias("last_id"),
        F.expr(count_data_lines_sql("problem IS NULL")).alias("good"),
        F.expr(count_data_lines_sql("problem IS NOT NULL")).alias("bad"),
    )
    file_window = Window.partitionBy("file_name")
    return blocks.select(
        "file_name",
        "block_start",
        (
            F.sum("lines").over(file_window.orderBy("block_start")) - F.col("last_id")
        ).alias("line_shift"),
        F.sum("good").over(file_window).alias("good_lines"),
        F.sum("bad").over(file_window).alias("bad_lines"),
    )


def numbered_data_lines(parsed_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the data lines with their ``line_no`` and file-level line counts."""
    lines_with_stats = lookup_join(parsed_lines, blocks, ["file_name", "block_start"])
    return lines_with_stats.withColumn(
        "line_no", F.expr("line_id + line_shift")
    ).filter(IS_DATA_LINE)
