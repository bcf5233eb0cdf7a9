"""Post-run sanity checks: table row counts and samples of the latest or top-ranked rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.entities import VERSION_COLUMN, Entity
from martwright.operators.ordering import top_k, with_global_row_number

SAMPLE_SIZE = 10


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, tagging each row with its source name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. Spark reuses shuffles shared between the tables."""
    return union_with_label(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        "table_name",
    )


def get_latest_rows(
    layers: Mapping[str, DataFrame], entity: Entity, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the ``k`` most recently updated rows of each layer. Null timestamps sort last."""
    order_by = [
        F.desc_nulls_last(name)
        for name in (VERSION_COLUMN, entity.key, *entity.attributes)
    ]
    return union_with_label(
        {
            name: top_k(df.selectExpr(*entity.columns), order_by, k)
            for name, df in layers.items()
        },
        "layer",
    )


def get_largest_discounts(mart: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``k`` mart rows with the largest discount, breaking ties by lowest sale id."""
    return top_k(mart, [F.desc("discount_applied"), "sale_id"], k)


def get_load_history(load_log: DataFrame) -> DataFrame:
    """Return the full load log with row numbers, starting from the latest entry."""
    return with_global_row_number(load_log, [F.desc("load_time"), "file_name"])
