"""Compare recommendations with a brute-force scoring implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.models.products import SHRINKAGE_STRENGTH, NUM_MINHASHES, recommend


def test_recommendations_match_brute_force_top_scores(spark):
    rng = random.Random(0)
    purchases = {
        buyer: set(rng.sample(range(40), rng.randint(1, 7))) for buyer in range(200)
    }
    hash_rows = (
        spark.range(40)
        .selectExpr(*(f"xxhash64(id, {seed})" for seed in range(NUM_MINHASHES)))
        .collect()
    )
    buckets = {
        buyer: {
            min(purchases[buyer], key=hashes.__getitem__) for hashes in zip(*hash_rows)
        }
        for buyer in purchases
    }
    counts = defaultdict(Counter)
    for buyer, products in purchases.items():
        for bucket in buckets[buyer]:
            counts[bucket].update(products)

    def score(buyer, product):
        return sum(
            counts[bucket][product] / (counts[bucket].total() + SHRINKAGE_STRENGTH)
            for bucket in buckets[buyer]
        )

    rows = [(buyer, product) for buyer in purchases for product in purchases[buyer]]
    recs = recommend(
        spark.createDataFrame(rows, "customer_id BIGINT, product_id BIGINT")
    ).collect()
    assert len(recs) == 5 * len(purchases)
    for buyer, position, product in recs:
        scores = sorted(
            score(buyer, candidate)
            for candidate in range(40)
            if candidate not in purchases[buyer]
        )
        assert product not in purchases[buyer] and score(
            buyer, product
        ) == pytest.approx(scores[-position])


def random_purchases(spark, n_buyers, n_products):
    rng = random.Random(1)
    rows = [
        (buyer, product)
        for buyer in range(n_buyers)
        for product in rng.sample(range(n_products), rng.randint(1, 9))
    ]
    return spark.createDataFrame(rows, "customer_id BIGINT, product_id BIGINT")


def test_broadcast_row_counts_do_not_exceed_purchase_count(spark, monkeypatch):
    purchases_df = random_purchases(spark, 200, 300)
    row_counts = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    assert recommend(purchases_df).count() == 5 * 200
    assert max(row_counts) <= purchases_df.count()


def test_recommendations_are_independent_of_tile_size(spark, monkeypatch):
    purchases_df = random_purchases(spark, 200, 300)
    expected = sorted(recommend(purchases_df).collect())
    for name, size in {
        "ENTRIES_PER_SLICE": 1000,
        "SLICES_PER_TILE": 3,
        "BUYERS_PER_TILE": 70,
    }.items():
        monkeypatch.setattr(f"martwright.models.products.{name}", size)
    assert sorted(recommend(purchases_df).collect()) == expected
