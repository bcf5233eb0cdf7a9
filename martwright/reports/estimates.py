"""Approximate aggregates using mergeable sketches. Each scans its input once and shuffles only the sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000

# A value's count error is less than 0.2% of the rows in its sketch.
TRACKED_VALUES = 2_000

# Shard each column's values across this many sketches so that no single task merges all partial sketches.
SKETCH_SHARDS = 16


def estimate_distinct_per_run(
    raw_df: DataFrame, keys_by_label: Mapping[str, str]
) -> DataFrame:
    """Return each run's ``row_count`` with approximate per-run and cumulative distinct counts for each key."""
    sketches = [
        F.hll_sketch_agg(key, HLL_PRECISION).alias(label)
        for label, key in keys_by_label.items()
    ]
    runs_df = raw_df.groupBy("load_time").agg(
        F.count("*").alias("row_count"), *sketches
    )
    # Each window partition sorts only one sketch per run.
    cumulative_window = Window.partitionBy("label").orderBy("load_time")
    estimates_df = runs_df.unpivot(
        ["load_time", "row_count"], list(keys_by_label), "label", "sketch"
    ).withColumns(
        {
            "run": F.hll_sketch_estimate("sketch"),
            "total": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    )
    pivot_columns = [
        F.expr(f"max(IF(label = '{label}', {scope}, 0)) AS {scope}_{label}")
        for scope in ("run", "total")
        for label in keys_by_label
    ]
    return estimates_df.groupBy("load_time", "row_count").agg(*pivot_columns)


def estimate_amount_quantiles(
    sales_df: DataFrame, group_column: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each group's exact ``sale_count`` and approximate amount percentiles, without interpolation."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped_df = (
        sales_df.dropna(subset="amount")
        .groupBy(group_column)
        .agg(F.count("*").alias("sale_count"), quantiles.alias("found"))
    )
    return grouped_df.selectExpr(
        group_column,
        "sale_count",
        *(f"found[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return values that account for at least ``min_support`` of a column's non-null rows, with estimated counts.

    The cutoff is 75% of ``min_support`` to allow for sketch error in both directions:
    no value at ``min_support`` is missed, and none below half of it is reported.
    """
    max_items_tracked = max(TRACKED_VALUES, int(20 / min_support))
    unpivoted_df = df.unpivot([], list(columns), "column_name", "key_value").dropna()
    shards_df = unpivoted_df.groupBy(
        "column_name", F.pmod(F.xxhash64("key_value"), SKETCH_SHARDS)
    ).agg(
        F.count("*").alias("shard_rows"),
        F.expr(
            f"approx_top_k(key_value, {max_items_tracked}, {max_items_tracked})"
        ).alias("top"),
    )
    return (
        shards_df.withColumn(
            "filled_rows", F.sum("shard_rows").over(Window.partitionBy("column_name"))
        )
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "filled_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("filled_rows"))
    )
