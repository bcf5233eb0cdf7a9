"""Approximate nearest neighbours with a permutation index (Amato and Savino, "Approximate similarity search in metric
spaces using inverted files", 2008).

Nearby vectors rank the pivots by distance in a similar order. Each vector is represented by its nearest pivots in
order, and is added to each pivot's posting list with that pivot's rank. A query reads the postings of its own nearest
pivots, ranks the vectors by Spearman's footrule distance, and reranks the top candidates by exact distance.

The index is sharded by id, so that even a large cluster of vectors is distributed evenly. Every shard reranks at
least a fixed fraction of its vectors, which keeps recall from falling as the table grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, numbers, ranges, to_list_array
from martwright.llm.tasks import probe_shards, stored
from martwright.llm.vectors import (
    QUERIES_PER_TILE,
    pairwise_distances,
    hits_to_columns,
    to_matrix,
    rank_top_k,
    sample_matrix,
    vector_udf,
)


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index that stores each vector with its pivot ``permutation`` and ``shard``."""

    entries: DataFrame
    pivots: np.ndarray
    depth: int
    shards: int
    shard_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        depth: int = 128,
        shard_size: int = 8192,
    ) -> PermutationIndex:
        """Index every vector by its ``depth`` nearest pivots, which are a sample of at most ``pivots`` vectors."""
        pivot_vectors = sample_matrix(vectors, pivots)
        n_shards = vectors.count() // shard_size + 1
        shard = F.pmod(F.xxhash64("vec_id"), n_shards).cast("int").alias("shard")
        entries = stored(
            vectors.select(
                "vec_id", "vector", _pivot_permutation(pivot_vectors, depth), shard
            )
        )
        return cls(entries, pivot_vectors, depth, n_shards, shard_size)

    def search(self, queries: DataFrame, k: int = 10, rerank: int = 400) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the Euclidean distance).

        Each shard computes exact distances for its top ``rerank`` candidates by footrule, doubling that number while
        the second half contains a hit, as happens within a tight cluster. The entry with the query's own id is
        excluded, and ties go to the smaller id. With ``k`` or fewer candidates, all are returned; with no queries or
        no entries, the result is empty. See :func:`~martwright.llm.vectors.select_valid_vectors` for the handling of
        nulls and duplicate rows. Other columns are ignored.
        """
        probes = queries.select(
            F.col("vec_id").alias("query_id"),
            "vector",
            _pivot_permutation(self.pivots, self.depth),
        )
        probes = stored(probes).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        )
        search = partial(
            _search_tile, pivots=len(self.pivots), k=k, rerank=max(rerank, k)
        )
        loads = {
            "entry_load": F.lit(0.5 / self.shard_size),
            "probe_load": F.lit(1 / QUERIES_PER_TILE),
        }
        hits = probe_shards(
            self.entries,
            probes,
            search,
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
            **loads,
        )
        return rank_top_k(hits, F.asc("score"), k)


class InvertedFiles:
    """Posting lists that map each pivot to the vectors whose permutation contains it, and its rank in each."""

    def __init__(self, permutations: np.ndarray, pivots: int) -> None:
        self._count, self._depth = permutations.shape
        self._vectors, self._ranks = np.divmod(
            np.argsort(permutations, axis=None).astype(np.int32), self._depth
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        self._starts = lengths_to_offsets(self._lengths)[:-1]

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance (the sum of absolute rank differences) from ``permutation`` to each vector's.

        A missing pivot has rank ``depth``. With no shared pivots the distance is ``depth * (depth + 1)``, and each
        shared pivot reduces it by twice the margin between ``depth`` and the larger of its two ranks.
        """
        lengths = self._lengths[permutation]
        postings = ranges(self._starts[permutation], lengths)
        rank_margins = self._depth - np.maximum(
            self._ranks[postings], np.repeat(np.arange(self._depth), lengths)
        )
        margin_sums = np.bincount(
            self._vectors[postings], rank_margins, self._count
        ).astype(np.int64)
        return self._depth * (self._depth + 1) - 2 * margin_sums


def _pivot_permutation(pivots: np.ndarray, depth: int) -> Column:
    def find_nearest_pivots(vectors: np.ndarray) -> pa.Array:
        distances = pairwise_distances(
            vectors, pivots.reshape(len(pivots), vectors.shape[1])
        )
        nearest = np.argsort(distances, axis=1)[:, :depth].astype(np.int32)
        return to_list_array(
            nearest.ravel(), np.arange(len(vectors) + 1) * nearest.shape[1]
        )

    return vector_udf(find_nearest_pivots, "ARRAY<INT>").alias("permutation")


def _search_tile(
    entries: pa.Table, queries: pa.Table, pivots: int, k: int, rerank: int
) -> dict:
    entries = entries.sort_by("vec_id")
    (ids,), vectors = numbers(entries, "vec_id"), to_matrix(entries["vector"])
    inverted_files = InvertedFiles(to_matrix(entries["permutation"]), pivots)

    def find_neighbours(
        query_id: int, query: np.ndarray, permutation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(ids != query_id)
        ranked_rows = np.sort(
            inverted_files.footrule(permutation)[candidates] * len(ids) + candidates
        ) % len(ids)
        rerank_rows = ranked_rows[:rerank]
        while True:
            distances = np.sqrt(np.square(vectors[rerank_rows] - query).sum(axis=1))
            top_k = np.lexsort((rerank_rows, distances))[:k]
            if (
                len(rerank_rows) == len(ranked_rows)
                or top_k.max() < len(rerank_rows) // 2
            ):
                return ids[rerank_rows[top_k]], distances[top_k]
            rerank_rows = ranked_rows[: 2 * len(rerank_rows)]

    (query_ids,) = numbers(queries, "query_id")
    return hits_to_columns(
        query_ids,
        map(
            find_neighbours,
            query_ids,
            to_matrix(queries["vector"]),
            to_matrix(queries["permutation"]),
        ),
    )
