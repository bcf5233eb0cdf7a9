"""Tests for the memory and compute costs of the toxicity model's index and term lookup."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm import block_max
from martwright.llm.arrays import ranges
from martwright.llm.block_max import BlockMaxIndex, EncodedVectors
from martwright.llm.toxicity import TermIndexer, count_terms


def test_search_uses_less_memory_than_index_when_all_vectors_tie():
    dense = np.ones((4000, 500), np.float32)
    index = BlockMaxIndex(*np.nonzero(dense), dense.ravel())
    tracemalloc.start()
    ids, _ = index.nearest(np.arange(500), np.ones(500), 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(ids) == [0, 1, 2] and peak_bytes < 8 * dense.size


def test_encoded_vectors_and_index_use_about_eight_bytes_per_entry():
    tracemalloc.start()
    vectors = EncodedVectors(
        np.full(4000, 500), 500, 7, lambda vectors, terms, codes: 1.0 + codes
    )
    for vec_id in range(4000):
        vectors.put(np.array([vec_id]), np.arange(500), np.full(500, vec_id % 7))
    index = BlockMaxIndex.of_coded(vectors)
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert retained_bytes < 8.5 * vectors.sizes.sum()
    assert list(index.nearest(np.array([3]), np.ones(1), 3)[0]) == [6, 13, 20]


def test_count_terms_does_not_rebuild_vocabulary_lookup_table():
    indexer = TermIndexer(pa.array([f"w{i}" for i in range(100_000)]))
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    counts, _ = count_terms(pa.array(["(W7) w7, other", "", "w99999-w3 é"]), indexer)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - bytes_before
        < indexer.terms.nbytes
    )
    assert list(zip(*counts)) == [(0, 7, 2), (2, 3, 1), (2, 99999, 1)]


def test_common_terms_with_common_codes_use_about_six_bytes_per_entry():
    terms = np.append(np.arange(498), [16_383, 16_384])
    tracemalloc.start()
    vectors = EncodedVectors(
        np.full(4000, 500), 16_385, 600, lambda vectors, terms, codes: 1.0 + codes
    )
    for vec_id in reversed(range(4000)):
        vectors.put(
            np.array([vec_id]), terms, np.append(vec_id % 600, np.full(499, vec_id % 4))
        )
    index = BlockMaxIndex.of_coded(vectors)
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert retained_bytes < 6.5 * vectors.sizes.sum()
    ids, products = index.nearest(np.array([0, 16_383, 16_384]), np.ones(3), 2)
    assert list(ids) == [599, 1199] and list(products) == [608, 608]


def test_search_skips_posting_lists_of_negligible_terms(monkeypatch):
    dense = np.random.default_rng(0).random((1000, 200))
    query = np.append(1, np.geomspace(1e-10, 1e-12, 199))
    index = BlockMaxIndex(*np.nonzero(dense), dense.ravel())
    read_sizes = []
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, sizes: read_sizes.append(sizes.sum()) or ranges(starts, sizes),
    )
    ids, _ = index.nearest(np.arange(200), query, 5)
    assert list(ids) == list(np.argsort(-dense @ query)[:5]) and sum(read_sizes) <= len(
        dense
    )


def test_batch_search_uses_single_pass_and_skips_blocks_of_negligible_terms(
    monkeypatch,
):
    dense = np.random.default_rng(0).random((1000, 200))
    query = np.append(1, np.geomspace(1e-10, 1e-12, 199))
    index = BlockMaxIndex(*np.nonzero(dense), dense.ravel())
    read_sizes = []
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, sizes: read_sizes.append(sizes.sum()) or ranges(starts, sizes),
    )
    queries = 200 * np.arange(11), np.tile(np.arange(200), 10), np.tile(query, 10)
    results = [
        list(ids) for ids, _ in index.nearest_to_each(*queries, 5, np.full(10, -1))
    ]
    assert results == [list(np.argsort(-dense @ query)[:5])] * 10
    assert len(read_sizes) == 1 and read_sizes[0] * block_max.BLOCK <= 10 * len(dense)


def test_search_uses_about_four_bytes_per_vector():
    weights = 1 / np.arange(1, 400_001)
    index = BlockMaxIndex(np.arange(len(weights)), np.zeros(len(weights), int), weights)
    tracemalloc.start()
    ids, _ = index.nearest(np.array([0]), np.ones(1), 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(ids) == [0, 1, 2] and peak_bytes < 5 * len(weights)


def test_search_ranks_only_groups_and_top_candidates(monkeypatch):
    weights = 1 / np.arange(1, 50_001)
    index = BlockMaxIndex(np.arange(len(weights)), np.zeros(len(weights), int), weights)
    input_sizes = []

    def spy_on(rank_fn):
        return lambda scores, *args: input_sizes.append(len(scores)) or rank_fn(
            scores, *args
        )

    monkeypatch.setattr(np, "sort", spy_on(np.sort))
    monkeypatch.setattr(np, "partition", spy_on(np.partition))
    ids, _ = index.nearest(np.array([0]), np.ones(1), 15)
    assert (
        list(ids) == list(range(15)) and 0 < sum(input_sizes) <= block_max.GROUPS + 30
    )


def test_ascii_words_bypass_regex_tokenization(monkeypatch):
    split, seen = pc.split_pattern_regex, []
    monkeypatch.setattr(
        pc,
        "split_pattern_regex",
        lambda words, pattern: seen.extend(words.to_pylist()) or split(words, pattern),
    )
    counts, _ = count_terms(
        pa.array(["Don't re-read a.b/c (Größe)"]),
        TermIndexer(pa.array(["don", "read", "größe"])),
    )
    assert list(counts.term) == [0, 1, 2] and "".join(seen) == "größe"
