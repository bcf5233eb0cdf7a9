"""Frequent itemset mining with exact counts, limited to pairs and triples.

MLlib's FP-growth cannot cap the itemset size at three: a few baskets sharing forty items would produce
2**40 itemsets. This module uses a level-wise (Apriori) search instead, extending only frequent itemsets.

Large baskets, such as the walk-in customer's, are counted by intersecting per-item posting lists.
To find itemsets that occur only in large baskets, it is enough to search them after removing each item from its
``min_count - 1`` largest baskets: a frequent itemset remains intact in the smallest basket containing it. This is
the prefix filter used in set-similarity joins. The remaining items are expanded into pairs as for any other basket.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.ordering import top_k
from martwright.session import materialized

LARGE_BASKET_THRESHOLD = 64

# Caps the length of each posting list. Only this many of the largest baskets are indexed; the rest are counted normally.
MOST_WIDE_BASKETS = 4_096


def frequent_sets(
    items: DataFrame,
    min_baskets: int,
    min_support: Fraction,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find frequent pairs and triples in (``basket``, ``item``) rows, which may contain duplicates.

    Returns the items ``a`` < ``b`` < ``c`` (null for a pair), ``basket_count`` and ``support``.
    ``size_threshold`` is the size above which a basket is treated as large. It affects performance only.
    """
    items = materialized(items.select("basket", "item").distinct())
    total_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    frequent_items = (
        items.groupBy("item").count().filter(F.col("count") >= min_count).select("item")
    )
    candidate_items = lookup_join(
        items, frequent_items, ["item"], "left_semi"
    ).withColumn("weight", F.lit(1))
    large_basket_sizes = (
        candidate_items.groupBy("basket")
        .count()
        .filter(F.col("count") > size_threshold)
    )
    large_baskets = materialized(
        top_k(
            large_basket_sizes, [F.desc("count"), "basket"], MOST_WIDE_BASKETS
        ).select("basket", "position")
    )
    posting_lists = None
    if not large_baskets.isEmpty():
        large_basket_items = materialized(
            lookup_join(candidate_items, large_baskets, ["basket"], hot_in=items)
        )
        posting_lists = materialized(
            large_basket_items.groupBy("item").agg(
                F.collect_list("position").alias("holders")
            )
        )
        size_rank = F.row_number().over(Window.partitionBy("item").orderBy("position"))
        pruned_items = large_basket_items.withColumn("rank", size_rank).filter(
            F.col("rank") >= min_count
        )
        regular_basket_items = lookup_join(
            candidate_items, large_baskets, ["basket"], "left_anti", hot_in=items
        )
        candidate_items = regular_basket_items.unionByName(
            pruned_items.selectExpr("basket", "item", "0 AS weight")
        )

    suffixes = _build_basket_suffixes(candidate_items, size_threshold)
    pairs = materialized(
        _count_frequent_itemsets(
            suffixes.withColumn("b", F.explode("later")),
            ["a", "b"],
            posting_lists,
            min_count,
        )
    )
    triples = _count_frequent_itemsets(
        _generate_candidate_triples(suffixes, pairs),
        ["a", "b", "c"],
        posting_lists,
        min_count,
    )
    itemsets = triples.unionByName(pairs, allowMissingColumns=True)
    return itemsets.withColumn("support", F.col("basket_count") / max(total_baskets, 1))


def _build_basket_suffixes(items: DataFrame, size_threshold: int) -> DataFrame:
    """Pair each basket item ``a`` with its sorted suffix ``later``, merging identical baskets and summing ``weight``.

    The arrays contain only frequent items, so their length is bounded by the mean basket size divided
    by the support, regardless of data volume. Suffixes of large baskets are rebalanced across all tasks.
    """
    baskets = items.groupBy("basket", "weight").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    baskets = materialized(
        baskets.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )

    def build_suffixes(condition: str) -> DataFrame:
        exploded = baskets.filter(condition).select(
            "*", F.posexplode("items").alias("place", "a")
        )
        return exploded.selectExpr(
            "a", "slice(items, place + 2, size(items)) AS later", "weight"
        )

    return build_suffixes(f"size(items) <= {size_threshold}").union(
        build_suffixes(f"size(items) > {size_threshold}").hint("rebalance")
    )


def _generate_candidate_triples(suffixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate the triples in each basket whose three pairs are all frequent."""
    adjacency_lists = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))

    def prune_suffixes(df: DataFrame, item_column: str) -> DataFrame:
        joined = lookup_join(
            df,
            adjacency_lists.toDF(item_column, "partners"),
            [item_column],
            hot_in=suffixes.select("a").toDF(item_column),
        )
        return joined.withColumn("later", F.array_intersect("partners", "later")).drop(
            "partners"
        )

    pair_occurrences = prune_suffixes(
        suffixes.filter("size(later) > 1"), "a"
    ).withColumn("b", F.explode("later"))
    return prune_suffixes(pair_occurrences, "b").withColumn("c", F.explode("later"))


def _count_frequent_itemsets(
    occurrences: DataFrame,
    item_columns: list[str],
    posting_lists: DataFrame | None,
    min_count: int,
) -> DataFrame:
    """Count each itemset, including the large baskets that contain it, and keep those reaching ``min_count``."""
    counts = candidates = occurrences.groupBy(*item_columns).agg(
        F.sum("weight").alias("basket_count")
    )
    if posting_lists is not None:
        for column in item_columns:
            counts = lookup_join(
                counts,
                posting_lists.toDF(column, f"holders_{column}"),
                [column],
                "left",
                hot_in=candidates,
            )
        common_baskets = reduce(
            F.array_intersect, [f"holders_{column}" for column in item_columns]
        )
        counts = counts.withColumn(
            "basket_count",
            F.col("basket_count") + F.zeroifnull(F.array_size(common_baskets)),
        )
    return counts.filter(F.col("basket_count") >= min_count).select(
        *item_columns, "basket_count"
    )
