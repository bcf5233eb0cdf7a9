"""Helpers shared by the two vector indexes, which both operate on ``vec_id`` and ``vector`` columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import combine_chunks
from martwright.llm.tasks import sample_by_hash, stored
from martwright.operators.ordering import top_per_key

QUERIES_PER_TILE = 2048
# Limits the size of the vector-to-pivot distance matrices.
VECTOR_BATCH_SIZE = 1024


def select_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for valid rows, deduplicated by id.

    Drops rows with a null id, a null or empty vector, or a null or non-finite component. Only vectors of the most
    common dimension are kept, with ties going to the largest. Duplicate ids keep their greatest vector.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    vectors = vectors.filter(F.isnotnull("vec_id") & (F.size("vector") > 0) & is_finite)
    vectors = stored(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common_dim = dim_counts.select(
        F.max_by("length", F.struct("count", "length"))
    ).first()[0]
    return vectors.filter(F.size("vector") == F.lit(most_common_dim))


def sample_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` rows by id hash and return their distinct vectors as the rows of a matrix."""
    sample = sample_by_hash(vectors, "vec_id", size).toArrow()
    return (
        np.unique(to_matrix(sample["vector"]).astype(np.float64), axis=0)
        if len(sample)
        else np.empty((0, 0))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return combine_chunks(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(points, dtype=np.float64).sum(axis=1)


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return point-to-pivot Euclidean distances, accurate to about eight digits relative to the vector norms."""
    squared_dists = (
        squared_norms(points)[:, None]
        + squared_norms(pivots)
        - 2 * (points.astype(np.float64) @ pivots.T)
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def vector_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: str
) -> Column:
    """Apply ``func(vector_matrix, *extra_cols)`` as an Arrow UDF over bounded-size chunks of rows."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                vectors, *columns = (
                    combine_chunks(batch).slice(start, VECTOR_BATCH_SIZE).flatten()
                )
                yield func(
                    to_matrix(vectors), *(column.to_numpy() for column in columns)
                )

    return apply_in_chunks(F.struct("vector", *extra_cols))


def hits_to_columns(
    query_ids: np.ndarray, hits: Iterable[tuple[np.ndarray, np.ndarray]]
) -> dict:
    """Flatten per-query ids and scores into ``query_id``, ``vec_id`` and ``score`` columns."""
    ids, scores = zip(*hits)
    repeated_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    return {
        "query_id": repeated_query_ids,
        "vec_id": np.concatenate(ids),
        "score": np.concatenate(scores),
    }


def rank_top_k(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` hits per query with a 1-based ``rank``. Ties go to the smaller ``vec_id``."""
    top_hits = top_per_key(hits, ["query_id"], [order_by, "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")
