"""Test the pivot and permutation indexes against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.llm import plans, plans_sql
from martwright.llm.arrays import best_first_top_k
from martwright.llm.permutation_index import InvertedFiles, PermutationIndex
from martwright.llm.pivot_search import PivotIndex, quantize_vectors
from martwright.llm.vectors import select_valid_vectors
from tests.llm.support import assert_matches_sql, table, with_clashing_columns
from tests.support import values

HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTORS = [
    (9001, None),
    (9002, []),
    (9003, [1.0, None, 0.0]),
    (9004, [math.nan, 0.0, 0.0]),
    (9005, [-math.inf, 0.0, 0.0]),
    (9006, [1.0]),
    (None, [1.0, 1.0, 1.0]),
]


def make_vectors_df(spark, rows):
    return select_valid_vectors(
        with_clashing_columns(
            table(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
        )
    )


def brute_force_top_k(points, query_ids, score_fn, sign, k=10):
    hits = []
    for query_id in query_ids:
        ranked = sorted(
            (sign * score_fn(points[query_id], point), i)
            for i, point in points.items()
            if i != query_id
        )
        hits += [
            (query_id, rank, vec_id, sign * sort_key)
            for rank, (sort_key, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def product(left, right):
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right))


def recall(actual, expected):
    return len(
        {(hit[0], hit[2]) for hit in actual} & {(hit[0], hit[2]) for hit in expected}
    ) / len(expected)


def test_pivot_search_is_exact_with_ties_varying_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    points = dict(
        enumerate((rng.normal(size=(400, 3)) * rng.lognormal(size=(400, 1))).tolist())
    )
    points |= {vec_id: [2.0, 2.0, -1.0] for vec_id in range(0, 400, 3)} | {
        10: [0.0] * 3,
        20: [3e5, -2e5, 1e5],
    }
    points[21] = [3e5, -2e5, 1e5 + 0.001]
    vectors = quantize_vectors(
        make_vectors_df(spark, [*points.items(), (5, points[5]), *INVALID_VECTORS])
    )
    hits_df = PivotIndex.build(vectors, pivots=8, shard_size=60).search(
        vectors.filter("vec_id % 10 = 0")
    )
    assert values(hits_df, *HIT_COLUMNS) == brute_force_top_k(
        points, range(0, 400, 10), product, -1
    )


def test_pivot_search_prunes_shards_of_other_clusters(spark):
    rng = np.random.default_rng(2)
    points = dict(
        enumerate(
            (
                np.eye(16)[rng.integers(16, size=1600)]
                + rng.normal(0, 0.01, (1600, 16))
            ).tolist()
        )
    )
    vectors = quantize_vectors(make_vectors_df(spark, points.items()))
    index = PivotIndex.build(vectors, pivots=64, shard_size=100)
    queries = vectors.filter("vec_id % 100 = 0")
    assert index.route(queries, 10)[1].count() < 16 * 17 / 3
    assert values(index.search(queries), *HIT_COLUMNS) == brute_force_top_k(
        points, range(0, 1600, 100), product, -1
    )


def test_best_first_top_k_prunes_blocks_by_upper_bound():
    scanned_blocks = []

    def score_blocks(blocks):
        scanned_blocks.extend(blocks.tolist())
        return blocks, blocks * 10

    assert (
        best_first_top_k(np.arange(100) * 10 + 5, score_blocks, 2)[0].tolist()
        == [99, 98]
        == scanned_blocks
    )


def test_footrule_from_postings_equals_sum_of_rank_differences():
    permutations = np.array(
        [np.random.default_rng(seed).permutation(12)[:5] for seed in range(30)]
    )
    ranks = np.array(
        [
            [row.index(n) if n in row else 5 for n in range(12)]
            for row in permutations.tolist()
        ]
    )
    assert (
        InvertedFiles(permutations, 12).footrule(permutations[0]).tolist()
        == abs(ranks - ranks[0]).sum(1).tolist()
    )


def test_permutation_index_meets_recall_on_clustered_and_unclustered_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(9000, 48))
    points[::3] = points[0] + rng.normal(0, 0.01, (3000, 48))
    points = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors = make_vectors_df(spark, points.items())
    hits = values(
        PermutationIndex.build(vectors).search(vectors.filter("vec_id % 200 = 0")),
        *HIT_COLUMNS
    )
    assert (
        recall(hits, brute_force_top_k(points, range(0, 9000, 200), math.dist, 1))
        >= 0.9
    )
    assert [hit[3] for hit in hits] == pytest.approx(
        [math.dist(points[q], points[v]) for q, _, v, _ in hits], 1e-12
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    points = {
        0: [1.0, 0.0, 0.0],
        7: [0.0, 1.0, 0.0],
        3: [0.0, 1.0, 0.0],
        5: [1.0, 0.0, 0.0],
    }
    vectors = make_vectors_df(
        spark, [*points.items(), (3, points[3]), *INVALID_VECTORS]
    )
    hits_df = PermutationIndex.build(vectors).search(vectors.filter("vec_id = 0"))
    assert values(hits_df, *HIT_COLUMNS) == [
        (0, 1, 5, 0.0),
        (0, 2, 3, math.sqrt(2)),
        (0, 3, 7, math.sqrt(2)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_returns_no_hits_without_candidates(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert PermutationIndex.build(vectors).search(vectors).collect() == []
    assert (
        PivotIndex.build(quantize_vectors(vectors))
        .search(quantize_vectors(vectors))
        .collect()
        == []
    )


def test_exact_and_approximate_search_plans_on_sample_data(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    assert_matches_sql(
        plans.exact_top_inner_products(spark, str(input_dir)),
        input_dir,
        plans_sql.EXACT_TOP_INNER_PRODUCTS,
    )
    points = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(input_dir / "embeddings.parquet").to_pylist()
    }
    expected = brute_force_top_k(
        points, [vec_id for vec_id in points if vec_id % 100 == 0], math.dist, 1
    )
    assert (
        recall(
            values(plans.approximate_neighbours(spark, str(input_dir)), *HIT_COLUMNS),
            expected,
        )
        >= 0.9
    )
