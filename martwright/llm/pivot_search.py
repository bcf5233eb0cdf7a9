"""Exact maximum inner product search with a pivot-distance index (Jagadish et al., "iDistance", 2005).

Vectors are sorted by nearest pivot and distance to it, so each contiguous range within a pivot forms an annulus. The
triangle inequality gives a lower bound on the distance from a query to any vector in an annulus. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this also gives an upper bound on their inner product. The search scans annuli in
descending order of upper bound until none can improve the current top k.

Pruning happens at two levels: across shards and within them. Each query searches its nearest shard first, and is then
routed only to shards that could improve that result. On unclustered data nothing is pruned and all tiles are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    best_first_top_k,
    lengths_to_offsets,
    changes,
    numbers,
    ranges,
    flags_to_offsets,
    to_list_array,
    to_struct,
)
from martwright.llm.tasks import probe_shards, stored
from martwright.llm.vectors import (
    QUERIES_PER_TILE,
    pairwise_distances,
    hits_to_columns,
    to_matrix,
    rank_top_k,
    sample_matrix,
    squared_norms,
    vector_udf,
)

ANNULUS_SIZE = 64
# Caps the size of the shard metadata sent to every task. Larger tables get larger shards, which are searched in chunks.
MAX_SHARDS = 4096
KMEANS_ITERATIONS = 5
# Upper bounds are padded by this fraction of the squared norms involved, well above any floating-point error.
ROUNDING_MARGIN = 1e-6
LONG_MAX = 2**63 - 1


class Annuli(NamedTuple):
    """Per-annulus statistics: ``pivot`` index, ``inner`` and ``outer`` radius, and maximum squared norm (``square``)."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray


def quantize_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component to ``floor(scale * x)``, dropping vectors that would overflow 64-bit integers."""
    in_range_df = vectors.filter(
        F.forall("vector", lambda x: F.abs(x * scale) < float(LONG_MAX))
    )
    return in_range_df.select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    )


@dataclass(frozen=True)
class PivotIndex:
    """Range-partitioned index ``entries``, with metadata for the ``annuli`` that make up the ``shards``."""

    entries: DataFrame
    pivots: np.ndarray
    shards: np.ndarray
    annuli: Annuli
    shard_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 128,
        sample_size: int = 8192,
        shard_size: int = 8192,
    ) -> PivotIndex:
        """Index the output of :func:`quantize_vectors`, fitting ``pivots`` centroids on up to ``sample_size`` rows."""
        centroids = _fit_centroids(sample_matrix(vectors, sample_size), pivots)
        index_key = vector_udf(
            partial(_compute_index_keys, pivots=centroids),
            "pivot BIGINT, distance DOUBLE, square DOUBLE",
        )
        keyed_df = vectors.select("vec_id", "vector", index_key.alias("key")).select(
            "vec_id", "vector", "key.*"
        )
        num_shards = min(vectors.count() // shard_size + 1, MAX_SHARDS)
        partitioned_df = keyed_df.repartitionByRange(
            num_shards, "pivot", "distance", "vec_id"
        )
        entries = stored(partitioned_df.withColumn("shard", F.spark_partition_id()))
        annulus_aggs = (
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("square"),
        )
        # Shards are range partitions, so this collects at most one row per shard plus one per pivot.
        shard_metadata = (
            entries.groupBy("shard", "pivot")
            .agg(*annulus_aggs)
            .toArrow()
            .sort_by("pivot")
            .sort_by("shard")
        )
        shard_ids, *annuli = numbers(shard_metadata, "shard", *Annuli._fields)
        return cls(entries, centroids, shard_ids, Annuli(*annuli), shard_size)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return up to ``k`` top inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The entry with the query's own id is excluded, and ties go to the smaller id. Scores are exact, but are clamped
        to the 64-bit integer range. The result is empty if there are no queries or no entries. See
        :func:`~martwright.llm.vectors.select_valid_vectors` for null and duplicate handling. Other columns are ignored.
        """
        initial_hits_df, routed_df = self.route(queries, k)
        return rank_top_k(
            initial_hits_df.union(self._probe(routed_df, k)), F.desc("score"), k
        )

    def route(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the hits from each query's nearest shard, and one row per query and remaining candidate shard."""
        shard_metadata = {
            "pivots": self.pivots,
            "annuli": self.annuli,
            "shards": self.shards,
        }
        nearest_shard = vector_udf(
            partial(_find_nearest_shard, **shard_metadata), "INT"
        )
        assigned_df = stored(
            queries.select(
                F.col("vec_id").alias("query_id"),
                "vector",
                nearest_shard.alias("shard"),
            )
        )
        neg_inf = F.lit(float("-inf"))
        initial_hits_df = stored(
            rank_top_k(
                self._probe(assigned_df.withColumn("floor", neg_inf), k),
                F.desc("score"),
                k,
            )
        )
        min_scores_df = initial_hits_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").cast("double").alias("floor")
        )
        bounded_df = assigned_df.join(min_scores_df, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", neg_inf)
        )
        candidate_shards = vector_udf(
            partial(_find_candidate_shards, **shard_metadata), "ARRAY<INT>", "floor"
        )
        routed_df = bounded_df.withColumn(
            "shard", F.explode(F.array_except(candidate_shards, F.array("shard")))
        )
        return initial_hits_df.drop("rank"), routed_df

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        loads = {
            "entry_load": F.lit(0.5 / self.shard_size),
            "probe_load": F.lit(1 / QUERIES_PER_TILE),
        }
        search_fn = partial(_search_tile, pivots=self.pivots, k=k)
        return probe_shards(
            self.entries,
            queries,
            search_fn,
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
            **loads,
        )


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations from a seeded random initialization."""
    centroids = np.random.default_rng(0).permutation(sample)[:num_centroids]
    for _ in range(KMEANS_ITERATIONS if len(sample) > num_centroids else 0):
        assignments = pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


def _compute_index_keys(vectors: np.ndarray, pivots: np.ndarray) -> pa.StructArray:
    distances = pairwise_distances(vectors, pivots)
    return to_struct(
        pivot=distances.argmin(axis=1),
        distance=distances.min(axis=1),
        square=squared_norms(vectors),
    )


def _distance_lower_bounds(pivot_distances: np.ndarray, annuli: Annuli) -> np.ndarray:
    """Return a lower bound on each query's distance to each annulus, given its distance to that annulus's pivot."""
    return np.maximum(
        np.maximum(annuli.inner - pivot_distances, pivot_distances - annuli.outer), 0
    )


def _inner_product_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli
) -> np.ndarray:
    """Return an upper bound on each query's inner product with the vectors in each annulus."""
    squared_norm_sums = squared_norms(queries)[:, None] + annuli.square
    min_distances = _distance_lower_bounds(
        pairwise_distances(queries, pivots)[:, annuli.pivot], annuli
    )
    return (squared_norm_sums - min_distances**2) / 2 + ROUNDING_MARGIN * (
        squared_norm_sums + squared_norms(pivots)[annuli.pivot]
    )


def _find_nearest_shard(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli, shards: np.ndarray
) -> pa.Array:
    if not len(shards):
        return pa.nulls(len(queries), pa.int32())
    pivot_distances = pairwise_distances(queries, pivots)[:, annuli.pivot]
    return pa.array(
        shards[
            (pivot_distances + _distance_lower_bounds(pivot_distances, annuli)).argmin(
                axis=1
            )
        ]
    )


def _find_candidate_shards(
    queries: np.ndarray,
    min_scores: np.ndarray,
    pivots: np.ndarray,
    annuli: Annuli,
    shards: np.ndarray,
) -> pa.Array:
    if not len(shards):
        return pa.nulls(len(queries), pa.list_(pa.int32()))
    is_candidate = (
        _inner_product_upper_bounds(queries, pivots, annuli) >= min_scores[:, None]
    )
    return to_list_array(
        shards[np.nonzero(is_candidate)[1]],
        lengths_to_offsets(is_candidate.sum(axis=1)),
    )


def _search_tile(
    entries: pa.Table, query_table: pa.Table, pivots: np.ndarray, k: int
) -> dict:
    entries = entries.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    vec_ids, pivot, distance, squared_norm = numbers(
        entries, "vec_id", "pivot", "distance", "square"
    )
    offsets = flags_to_offsets(changes(pivot, np.arange(len(vec_ids)) // ANNULUS_SIZE))
    starts, sizes = offsets[:-1], np.diff(offsets)
    annuli = Annuli(
        pivot[starts],
        distance[starts],
        distance[offsets[1:] - 1],
        np.maximum.reduceat(squared_norm, starts),
    )
    vectors, queries = to_matrix(entries["vector"]), to_matrix(query_table["vector"])
    upper_bounds = _inner_product_upper_bounds(queries, pivots, annuli)
    # float64 is exact for integer sums below 2**53; fall back to Python integers for larger ones.
    exact_dtype = (
        np.float64
        if squared_norm.max() * squared_norms(queries).max() < 2.0**104
        else object
    )
    vectors, queries = vectors.astype(exact_dtype), queries.astype(exact_dtype)

    def score_annuli(
        annulus_indices: np.ndarray, query: np.ndarray, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = ranges(starts[annulus_indices], sizes[annulus_indices])
        rows = rows[vec_ids[rows] != query_id]
        return vec_ids[rows], np.clip(
            vectors.take(rows, axis=0) @ query, -LONG_MAX, LONG_MAX
        ).astype(np.int64)

    query_ids, min_scores = numbers(query_table, "query_id", "floor")
    hits = (
        best_first_top_k(
            query_bounds,
            partial(score_annuli, query=query, query_id=query_id),
            k,
            min_score,
        )
        for query_bounds, query, query_id, min_score in zip(
            upper_bounds, queries, query_ids, min_scores
        )
    )
    return hits_to_columns(query_ids, hits)
