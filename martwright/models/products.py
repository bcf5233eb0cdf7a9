"""Market basket analysis and product recommendations based on purchase history."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.models.charts import top_k_recommendations, packed_chart
from martwright.operators.itemsets import frequent_sets
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import top_per_key, with_global_row_number
from martwright.session import materialized

# Number of MinHash functions used to cluster buyers.
NUM_MINHASHES = 16

# Pseudocount added to each cluster's purchase total, so that one buyer's history cannot produce a high score.
SHRINKAGE_STRENGTH = 150

# Generate long position ranges in chunks of this size, so that array size does not grow with a buyer's history.
POSITIONS_PER_ARRAY = 10_000

# Cluster scores are partitioned by product into slices of about this many entries. A task deserializes one at a time.
ENTRIES_PER_SLICE = 3_000_000

# Maximum number of packed slices and approximate number of buyers per task.
SLICES_PER_TILE = 32
BUYERS_PER_TILE = 1_000_000


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find frequent product pairs and triples. A basket is one customer's purchases in one store on one day."""
    items = sales.dropna(subset=["product_id", "store_id"]).selectExpr(
        "struct(customer_id, store_id, sale_date) AS basket", "product_id AS item"
    )
    return frequent_sets(items, min_baskets, min_support).withColumnsRenamed(
        {c: f"product_{c}" for c in "abc"}
    )


def recommend(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, ranked by ``position``.

    Buyers are clustered by MinHashes of their purchase history (Das et al., "Google News personalization", 2007): each
    hash function assigns two buyers to the same cluster (``circle``) with probability equal to the Jaccard similarity
    of their histories. A cluster scores each product by its share of the members' purchases. The result is the exact
    top ``k`` by total score across all of the buyer's clusters.

    Remaining positions fall back to best sellers, so a buyer gets fewer than ``k`` only if there are no more products.
    """
    customer_products = materialized(
        sales.dropna(subset="product_id").select("customer_id", "product_id").distinct()
    )
    ranks = with_global_row_number(
        customer_products.groupBy("product_id").count(), [F.desc("count"), "product_id"]
    )
    ranks = materialized(ranks.selectExpr("product_id", "position AS sales_rank"))
    purchases = materialized(lookup_join(customer_products, ranks, ["product_id"]))
    buyers = materialized(_cluster_buyers(purchases))
    order_by = [F.desc("score"), F.asc_nulls_last("sales_rank"), "product_id"]
    recommendations = materialized(
        top_per_key(
            _score_candidates(purchases, buyers, k), ["customer_id"], order_by, k
        )
    )

    fallback_buyers = buyers.join(
        recommendations.filter(f"position = {k}"), "customer_id", "left_anti"
    )
    fallback_buyers = materialized(fallback_buyers.select("customer_id", "owned"))
    exclusions = recommendations.select("customer_id", "product_id").union(
        customer_products
    )
    exclusions = lookup_join(
        exclusions, fallback_buyers, ["customer_id"], "left_semi"
    ).union(customer_products.filter("customer_id IS NULL"))
    fallback_products = (
        _get_best_sellers(fallback_buyers, ranks, k)
        .union(exclusions.selectExpr("*", "0 AS sales_rank"))
        .groupBy("customer_id", "product_id")
        .agg(F.min("sales_rank").alias("sales_rank"))
        .filter("sales_rank > 0")
    )
    partial_top_k = lookup_join(
        recommendations.drop("position"), fallback_buyers, ["customer_id"], "left_semi"
    )
    padded_top_k = top_per_key(
        partial_top_k.unionByName(fallback_products, allowMissingColumns=True),
        ["customer_id"],
        order_by,
        k,
    )
    return recommendations.unionByName(padded_top_k.filter("score IS NULL")).select(
        "customer_id", "position", "product_id"
    )


def _cluster_buyers(purchases: DataFrame) -> DataFrame:
    """Return each buyer's product count (``owned``) and clusters (``circles``), each with its purchase ``total``."""
    minhashes = (
        F.min_by("sales_rank", F.xxhash64("product_id", F.lit(seed)))
        for seed in range(NUM_MINHASHES)
    )
    clusters = F.array_distinct(F.array(*minhashes)).alias("circles")
    # Repartition first: purchase rows are much smaller than partial aggregates, and a buyer has at most one per product.
    buyers = (
        purchases.repartition("customer_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("owned"), clusters)
    )
    memberships = materialized(
        buyers.selectExpr("customer_id", "owned", "explode(circles) AS circle")
    )
    cluster_totals = materialized(
        memberships.groupBy("circle").agg(F.sum("owned").alias("total"))
    )
    by_buyer = lookup_join(memberships, cluster_totals, ["circle"]).groupBy(
        "customer_id", "owned"
    )
    return by_buyer.agg(F.collect_list(F.struct("circle", "total")).alias("circles"))


def _build_cluster_scores(
    purchases: DataFrame, buyers: DataFrame, num_slices: int
) -> DataFrame:
    """Compute each product's purchase share per cluster, in units of 1e-17, packed into one row per ``slice``."""
    cluster_purchases = lookup_join(
        purchases, buyers.drop("owned"), ["customer_id"]
    ).drop("customer_id")
    return (
        cluster_purchases.repartitionById(num_slices, "slice")
        .selectExpr("slice", "sales_rank", "product_id", "inline(circles)")
        .groupBy("slice", "sales_rank", "product_id", "circle", "total")
        .agg(
            F.expr(
                f"BIGINT(CAST(count(*) / (total + {SHRINKAGE_STRENGTH}) AS DECIMAL(18, 17)) * {10**17}BD) AS share"
            )
        )
        .drop("total")
        .groupBy("slice")
        .applyInArrow(
            packed_chart,
            "slice INT, ranks ARRAY<BIGINT>, products ARRAY<BIGINT>, entries BINARY",
        )
    )


def _score_candidates(purchases: DataFrame, buyers: DataFrame, k: int) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products per product block, with summed cluster shares as ``score``.

    Each pair of product block (``shelf``) and buyer block (``block``) gets its own partition (``tile``).
    A buyer's score for a product is then computed within one task, so its individual terms are never shuffled.
    """
    buyers = buyers.dropna(subset="customer_id")
    purchases = purchases.dropna(subset="customer_id")
    num_buyers, num_entries = buyers.selectExpr(
        "count(*)", "nvl(sum(owned * size(circles)), 0)"
    ).first()
    parallelism = buyers.sparkSession.sparkContext.defaultParallelism
    num_slices = max(parallelism, math.ceil(num_entries / ENTRIES_PER_SLICE))
    num_product_blocks = math.ceil(num_slices / SLICES_PER_TILE)
    num_buyer_blocks = max(
        math.ceil(parallelism / num_product_blocks),
        math.ceil(num_buyers / BUYERS_PER_TILE),
    )
    purchases = purchases.withColumn(
        "slice", F.expr(f"INT((sales_rank - 1) % {num_slices})")
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled_df = df.withColumn(
            "tile", F.expr(f"INT(shelf * {num_buyer_blocks} + block)")
        ).drop("shelf", "block")
        return tiled_df.repartitionById(
            num_product_blocks * num_buyer_blocks, "tile"
        ).groupBy("tile")

    product_block_sql = f"slice % {num_product_blocks} AS shelf"
    buyer_block_sql = f"pmod(hash(customer_id), {num_buyer_blocks}) AS block"
    packed_slices = _build_cluster_scores(purchases, buyers, num_slices).selectExpr(
        "*", product_block_sql, f"explode(sequence(0, {num_buyer_blocks - 1})) AS block"
    )
    all_product_blocks_sql = f"explode(sequence(0, {num_product_blocks - 1})) AS shelf"
    buyers_and_purchases = buyers.selectExpr(
        "customer_id",
        "owned",
        "circles.circle AS circles",
        all_product_blocks_sql,
        buyer_block_sql,
    )
    buyers_and_purchases = buyers_and_purchases.unionByName(
        purchases.selectExpr(
            "customer_id", "sales_rank", product_block_sql, buyer_block_sql
        ),
        allowMissingColumns=True,
    )
    schema = "customer_id BIGINT, product_id BIGINT, score BIGINT, sales_rank BIGINT"
    return (
        group_by_tile(packed_slices)
        .cogroup(group_by_tile(buyers_and_purchases))
        .applyInArrow(lambda left, right: top_k_recommendations(left, right, k), schema)
    )


def _get_best_sellers(buyers: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """Return the top n + k best sellers for a buyer who owns n products, enough to include k unpurchased ones."""
    chunk_starts = buyers.selectExpr(
        "*", f"explode(sequence(1L, owned + {k}, {POSITIONS_PER_ARRAY})) AS start"
    )
    ranks_sql = f"explode(sequence(start, least(start + {POSITIONS_PER_ARRAY - 1}, owned + {k}))) AS sales_rank"
    best_sellers = lookup_join(
        chunk_starts.selectExpr("customer_id", ranks_sql), ranks, ["sales_rank"]
    )
    return best_sellers.select("customer_id", "product_id", "sales_rank")
