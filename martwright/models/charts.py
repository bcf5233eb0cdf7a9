"""Task-local top-k scoring for one block of buyers and a subset of the product slices.

A product's score is the sum of its purchase shares across the buyer's MinHash clusters (the ``circle`` column).
Products are identified by ``sales_rank``, and each cluster by the ``sales_rank`` of its MinHash product. Shares are
integers, so scores do not depend on summation order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTE_SORT_BATCH_SIZE = 1 << 17
# Shares are below 2**57. Dropping this many low bits lets a share and a cluster ID fit in one search key.
FINE_BITS = 26
UNRANKED = np.iinfo(np.int64).max


def packed_chart(entries: pa.Table) -> pa.Table:
    """Serialize one slice's entries into a single compressed row, sorted by cluster and descending share."""
    clusters, sales_ranks, product_ids, shares = _columns_to_numpy(
        entries, "circle", "sales_rank", "product_id", "share"
    )
    unique_ranks, first_idx, items = np.unique(
        sales_ranks, return_index=True, return_inverse=True
    )
    sorted_entries = pa.table(
        {"circle": clusters, "item": items, "share": shares}
    ).take(np.lexsort((items, -shares, clusters)))
    sink = pa.BufferOutputStream()
    encodings = {"circle": "DELTA_BINARY_PACKED", "item": "BYTE_STREAM_SPLIT"}
    pq.write_table(
        sorted_entries,
        sink,
        compression="zstd",
        use_dictionary=["share"],
        column_encoding=encodings,
    )
    row = {
        "ranks": [unique_ranks],
        "products": [product_ids[first_idx].astype(np.int64)],
        "entries": [sink.getvalue().to_pybytes()],
    }
    return pa.table({"slice": entries["slice"][:1], **row})


def top_k_recommendations(
    packed_slices: pa.Table, buyers_and_purchases: pa.Table, k: int
) -> pa.Table:
    """Return each buyer's top ``k`` unpurchased products. Rows with ``circles`` are buyers; the rest are purchases."""
    is_buyer = buyers_and_purchases["circles"].is_valid()
    buyers = buyers_and_purchases.filter(is_buyer).sort_by("customer_id")
    customer_ids, owned_counts = _columns_to_numpy(buyers, "customer_id", "owned")
    purchaser_ids, purchased_ranks = _columns_to_numpy(
        buyers_and_purchases.filter(pc.invert(is_buyer)), "customer_id", "sales_rank"
    )
    top_k = _TopKAccumulator(
        buyers["circles"],
        owned_counts,
        np.sort(customer_ids.searchsorted(purchaser_ids) << 32 | purchased_ranks),
        k,
    )
    for row_idx in (
        pc.sort_indices(packed_slices["slice"]).to_pylist() if len(customer_ids) else ()
    ):
        top_k.add(_ChartSlice(packed_slices.slice(row_idx, 1)))
    has_score = top_k.scores > 0
    return pa.table(
        {
            "customer_id": customer_ids.repeat(has_score.sum(axis=1)).astype(np.int64),
            "product_id": top_k.products[has_score],
            "score": top_k.scores[has_score],
            "sales_rank": pa.array(
                top_k.ranks[has_score], mask=top_k.ranks[has_score] == UNRANKED
            ),
        }
    )


class _ChartSlice:
    """A deserialized slice of cluster scores. Each ``item`` is an index into ``ranks`` and ``products``."""

    def __init__(self, row: pa.Table) -> None:
        self.ranks, self.products = (
            row[name][0].values.to_numpy() for name in ("ranks", "products")
        )
        entries = pq.ParquetFile(pa.BufferReader(row["entries"][0].as_buffer())).read(
            use_threads=False
        )
        self.circle, self.item, self.share = _columns_to_numpy(
            entries, "circle", "item", "share"
        )
        self._levels = (self.circle << 32) - (self.share >> FINE_BITS)
        pair_keys = self.circle << 32 | self.item
        self._order = np.argsort(pair_keys, kind="stable")
        self._pairs = pair_keys[self._order]

    def stops(self, clusters: np.ndarray, min_shares: np.ndarray) -> np.ndarray:
        """Return an offset per cluster from which all its remaining shares are below the given minimum."""
        return self._levels.searchsorted(
            (clusters << 32) - (min_shares >> FINE_BITS), "right"
        )

    def votes(self, offsets: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Look up each item's share in a cluster's entries at or after the given offset. Return zero if absent."""
        positions, found = _search_sorted(
            self._pairs, self.circle[offsets] << 32 | items
        )
        entry_idx = self._order[positions]
        return self.share[entry_idx] * (found & (entry_idx >= offsets))


class _TopKAccumulator:
    """The running top-k ``products``, with their ``scores`` and tie-breaking ``ranks``, in one row per buyer."""

    def __init__(
        self,
        clusters: pa.ChunkedArray,
        owned_counts: np.ndarray,
        purchase_keys: np.ndarray,
        k: int,
    ) -> None:
        self._circles, self._circle = np.unique(
            pc.list_flatten(clusters).to_numpy(), return_inverse=True
        )
        self._circle_counts = pc.list_value_length(clusters).to_numpy()
        self._buyer = np.arange(len(owned_counts)).repeat(self._circle_counts)
        self._reach = owned_counts + k
        self._purchases = purchase_keys
        self._k = k
        self.scores, self.ranks, self.products = np.zeros(
            (3, len(owned_counts), k), np.int64
        )

    def add(self, score_slice: _ChartSlice) -> None:
        """Merge a slice's products into each buyer's top k.

        Scan each cluster until the unscanned shares cannot add up to the threshold, a lower bound on the k-th best
        score. Then look up the remaining shares only for products that could still reach that threshold.
        """
        starts, ends = (
            score_slice.circle.searchsorted(self._circles, side)[self._circle]
            for side in ("left", "right")
        )
        nonempty_idx = np.flatnonzero(starts < ends)
        range_buyers = self._buyer[nonempty_idx]
        starts = starts[nonempty_idx]
        ends = ends[nonempty_idx]
        thresholds = self._sure_scores(score_slice, range_buyers, starts, ends)
        min_shares = (thresholds // (2 * self._circle_counts))[range_buyers]
        stops = ends.copy()
        pruned_idx = np.flatnonzero(score_slice.share[ends - 1] < min_shares)
        stops[pruned_idx] = score_slice.stops(
            score_slice.circle[starts[pruned_idx]], min_shares[pruned_idx]
        )
        pruned_idx = pruned_idx[stops[pruned_idx] < ends[pruned_idx]]
        min_scores = thresholds.copy()
        pruned_counts = np.bincount(range_buyers[pruned_idx], minlength=len(thresholds))
        np.subtract.at(
            min_scores, range_buyers[pruned_idx], score_slice.share[stops[pruned_idx]]
        )
        pruned_offsets = pruned_counts.cumsum() - pruned_counts
        for buyers, items, scores in self._sums(
            score_slice, range_buyers, starts, stops - starts, min_scores
        ):
            for batch in _steps(buyers, pruned_counts[buyers]):
                counts = pruned_counts[buyers[batch]]
                candidate_idx = np.arange(batch.start, batch.stop).repeat(counts)
                tail_offsets = stops[
                    pruned_idx[_concat_ranges(pruned_offsets[buyers[batch]], counts)]
                ]
                np.add.at(
                    scores,
                    candidate_idx,
                    score_slice.votes(tail_offsets, items[candidate_idx]),
                )
            ranks = np.where(
                score_slice.ranks[items] <= self._reach[buyers],
                score_slice.ranks[items],
                UNRANKED,
            )
            self._insert(np.stack([buyers, scores, ranks, score_slice.products[items]]))

    def _sure_scores(
        self,
        score_slice: _ChartSlice,
        range_buyers: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return each buyer's current k-th best score, falling back to a bound from their clusters' top entries."""
        thresholds = self.scores[:, -1].copy()
        missing_idx = np.flatnonzero(thresholds[range_buyers] == 0)
        lengths = np.minimum(
            ends[missing_idx] - starts[missing_idx],
            self._reach[range_buyers[missing_idx]],
        )
        for buyers, _, scores in self._sums(
            score_slice,
            range_buyers[missing_idx],
            starts[missing_idx],
            lengths,
            np.zeros_like(thresholds),
        ):
            kth_idx = np.lexsort((-scores, buyers))[
                np.arange(len(buyers)) - buyers.searchsorted(buyers) == self._k - 1
            ]
            thresholds[buyers[kth_idx]] = scores[kth_idx]
        return thresholds

    def _sums(
        self,
        score_slice: _ChartSlice,
        range_buyers: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sum shares over the entry ranges, yielding buyers, unpurchased items and scores that reach ``min_scores``."""
        for batch in _steps(range_buyers, lengths):
            entry_idx = _concat_ranges(starts[batch], lengths[batch])
            pair_keys = (range_buyers[batch] << 32).repeat(
                lengths[batch]
            ) | score_slice.item[entry_idx]
            order = np.argsort(pair_keys, kind="stable")
            pair_keys = pair_keys[order]
            group_starts = _run_starts(pair_keys)
            pair_keys = pair_keys[group_starts]
            scores = np.add.reduceat(score_slice.share[entry_idx][order], group_starts)
            candidate_idx = np.flatnonzero(scores >= min_scores[pair_keys >> 32])
            buyers = pair_keys[candidate_idx] >> 32
            items = pair_keys[candidate_idx] & 0xFFFFFFFF
            is_unpurchased = ~_search_sorted(
                self._purchases, buyers << 32 | score_slice.ranks[items]
            )[1]
            yield buyers[is_unpurchased], items[is_unpurchased], scores[
                candidate_idx[is_unpurchased]
            ]

    def _insert(self, candidates: np.ndarray) -> None:
        """Insert (buyer, score, rank, product) columns, one per buyer per pass. They must be sorted by buyer."""
        while (candidates := candidates[:, self._beat(candidates, -1)]).size:
            buyer_starts = _run_starts(candidates[0])
            buyers, *fields = selected = candidates[:, buyer_starts]
            outranks = np.column_stack(
                [self._beat(selected, position) for position in range(self._k)]
            )
            for top_values, field in zip(
                (self.scores, self.ranks, self.products), fields
            ):
                top_values[buyers, 1:] = np.where(
                    outranks[:, :-1], top_values[buyers, :-1], top_values[buyers, 1:]
                )
                top_values[buyers, outranks.argmax(axis=1)] = field
            candidates = np.delete(candidates, buyer_starts, axis=1)

    def _beat(self, candidates: np.ndarray, position: int) -> np.ndarray:
        buyers, scores, ranks, products = candidates
        current_scores, current_ranks, current_products = (
            top_values[:, position][buyers]
            for top_values in (self.scores, self.ranks, self.products)
        )
        return (scores > current_scores) | (scores == current_scores) & (
            (ranks < current_ranks)
            | (ranks == current_ranks) & (products < current_products)
        )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each key, returning in-bounds positions and a mask of exact matches."""
    positions = np.minimum(sorted_values.searchsorted(keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal non-negative integers."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _steps(buyers: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Return batch slices with a bounded sum of ``sizes``, never splitting a buyer across batches."""
    buyer_starts = _run_starts(buyers)
    batch_starts = buyer_starts[
        _run_starts((sizes.cumsum() - sizes)[buyer_starts] // VOTE_SORT_BATCH_SIZE)
    ]
    return (
        slice(start, stop) for start, stop in pairwise([*batch_starts, len(buyers)])
    )
