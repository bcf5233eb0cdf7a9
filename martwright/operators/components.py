"""Connected components of items linked by shared values, directly or transitively.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each node is labelled with the lowest-hash node in its neighbourhood, and the graph of labels is
contracted in turn. The graph shrinks by a constant factor per pass in expectation, regardless of topology. Here
each task labels whole components of its local edges rather than just direct neighbours, which saves most passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.session import materialized

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def group_by_shared_links(
    memberships: DataFrame,
    id_col: str,
    link_cols: Sequence[str],
    chunk_size: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Group items that share ``link_cols`` values, returning ``id_col``, ``group_id`` (lowest ID) and ``group_size``.

    IDs must be integers. Items that share a value are connected to the lowest ID among them rather than pairwise,
    so even a value shared by a third of all items produces only one edge per item.
    """
    hubs = (
        memberships.groupBy(*link_cols)
        .agg(F.min(id_col).alias("b"), F.max(id_col).alias("last"))
        .filter("b != last")
    )
    edges = lookup_join(
        memberships, materialized(hubs.drop("last")), link_cols
    ).selectExpr(f"{id_col} AS a", "b")
    return group_by_edges(edges, id_col, chunk_size)


def group_by_edges(
    edges: DataFrame, id_col: str, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Group nodes connected by edges ``a``-``b``, returning ``id_col``, ``group_id`` (lowest ID) and ``group_size``."""
    labels = connected_components(edges, chunk_size)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, ["label"]).selectExpr(
        f"node AS {id_col}", "group_id", "group_size"
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the component ``label`` of each ``node`` in the edges ``a``-``b``. Self-loops are ignored.

    Each task holds ``chunk_size`` edges at a time. The final pass runs once the graph fits in a single chunk.
    """
    label_maps = []
    edges = _materialize_edges(edges)
    while edges.count() > chunk_size:
        # Range partitioning co-locates nearby IDs but can still split a hub's edges across partitions.
        local_labels = _compute_local_labels(
            edges.repartitionByRange("b", "a"), len(label_maps), chunk_size
        )
        label_maps.append(
            materialized(
                local_labels.groupBy("node").agg(
                    F.min_by("label", "label_hash").alias("label")
                )
            )
        )
        edges = _materialize_edges(_relabel_nodes(edges, label_maps[-1], "a", "b"))
    labels = materialized(
        _compute_local_labels(edges.coalesce(1), len(label_maps), chunk_size).drop(
            "label_hash"
        )
    )
    # Compose the smallest label maps first, so that the largest is joined only once.
    while label_maps:
        labels = materialized(_relabel_nodes(label_maps.pop(), labels, "label"))
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialized(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    result_df = df
    for column in columns:
        joined_df = lookup_join(
            result_df, labels.toDF(column, "_new"), [column], "left", hot_in=df
        )
        result_df = joined_df.withColumn(column, F.coalesce("_new", column)).select(
            *df.columns
        )
    return result_df


def _compute_local_labels(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Label each node with a representative of its component, once per chunk containing that node."""
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
    )
    return hashed_edges.mapInArrow(
        partial(_label_chunks, size=chunk_size),
        "node BIGINT, label BIGINT, label_hash BIGINT",
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        if (num_rows := num_rows + len(batch)) >= size:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def _label_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node in its component within each chunk of edges."""
    for chunk in _chunk_batches(batches, size):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # For a fixed seed the hash is collision-free on 64-bit IDs, so nodes can be indexed in hash order.
        hashes, first_idx, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b]).astype(np.int64)[first_idx]
        roots = _find_component_roots(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "label_hash": hashes[roots]}
        )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find with path compression."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
