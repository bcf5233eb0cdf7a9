"""Ranking and row numbering that avoid moving an entire table, or all rows of a hot key, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import checkpoint_to_scratch

Order = Sequence[Column | str]


def max_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return each key with the fields of its maximum ``rank`` struct. Fields are compared in order, with nulls lowest.

    Partial aggregation runs before the shuffle, so a hot key sends one row per map task.
    """
    ranked = df.select(*keys, rank.alias("_rank"))
    return (
        ranked.groupBy(*keys)
        .agg(F.max("_rank").alias("_rank"))
        .selectExpr(*keys, "_rank.*")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each key, sorted by ``order``."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each key, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``k`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(f"{rank_column} <= {k}")


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading ``position`` column."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def preview(df: DataFrame, k: int) -> DataFrame:
    """Return ``k`` arbitrary rows, numbered from 1 in a leading ``row_no`` column."""
    return df.limit(k).select(
        F.row_number().over(Window.orderBy(df.columns[0])).alias("row_no"), "*"
    )


def with_global_row_number(df: DataFrame, order: Order) -> DataFrame:
    """Number all rows from 1 in a leading ``position`` column. Tied rows get consecutive numbers.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    partitioned = _partition_by_range(df, order)
    # One row per shuffle partition, regardless of table size.
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets = partition_sizes.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
    )
    return partitioned.join(F.broadcast(offsets), "_range").selectExpr(
        "_place + _shift AS position", *df.columns
    )


def with_lag(
    df: DataFrame, key: str, order: Order, value_column: str, output_column: str
) -> DataFrame:
    """Add ``lag(value_column)`` per non-null ``key`` as ``output_column``, allowing a key to span multiple tasks.

    Only the first row of each range partition needs a cross-partition value: the previous partition's last row.
    """
    partitioned = _partition_by_range(df, [key, *order])
    last_rows = partitioned.groupBy("_range").agg(
        F.max_by(F.struct(key, value_column), "_place").alias("_last")
    )
    # One row per shuffle partition, regardless of table size.
    boundary_rows = last_rows.select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried")
    )
    local_lag = F.lag(F.struct(key, value_column)).over(
        Window.partitionBy("_range").orderBy("_place")
    )
    return (
        partitioned.join(F.broadcast(boundary_rows), "_range")
        .withColumn("_before", F.coalesce(local_lag, "_carried"))
        .select(
            *df.columns,
            F.expr(f"IF(_before.{key} = {key}, _before.{value_column}, NULL)").alias(
                output_column
            ),
        )
    )


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Sort ``df`` into range partitions of similar size. ``_place`` is consecutive within each ``_range``.

    Using the input partition ID as the final sort key lets tied rows be split across partitions. Spark resamples
    the range bounds on every evaluation, so the checkpoint is needed for all consumers to see the same partitions.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint_to_scratch(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order)
        .withColumns(position_columns)
    )
