"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from martwright.llm.arrays import (
    lengths_to_offsets,
    changes,
    lengths_to_parent_indices,
    ranges,
    flags_to_offsets,
)

# Posting budget for the first search pass: a base amount plus an amount per term. It doubles with each further pass.
FIRST_POSTINGS = 4000
POSTINGS_PER_TERM = 4
# Postings per block. A pass must budget at least half a block per term, or it might not read any blocks.
BLOCK = 8
# Number of queries whose passes are planned in one batch.
QUERIES_PER_PASS = 32
# Initial depth, in postings, that gives an unread posting list a share of the pass budget.
HEAD_START = 8
# Cost model: reading a posting, measured in entry multiplications, and a pass over the terms, in posting reads.
POSTING_COST = 3
PASS_COST = 5000
# Scores are rounded to this many decimals so that ties do not depend on summation order.
DECIMALS = 12
# Number of postings sorted or read per batch. Bounds memory usage during indexing and search.
POSTINGS_PER_SORT = 1 << 17
# Number of vectors scored per batch, regardless of how many candidates are nearly tied.
VECTORS_PER_PRODUCT = 256
# Number of vector groups. The per-group maximum scores give a lower bound on the overall k-th best score.
GROUPS = 1024
# A posting stores only the upper 16 bits of its float32 weight. The true weight is larger by at most this factor.
COARSENESS = 1.008
# Scores accumulate in float32, so each term can add this much relative error to the ratio of two scores.
ROUNDING = 2.0**-23
# Query terms are marked by their low bits in a filter that is small enough to stay in the CPU cache.
SIEVE_MASK = (1 << 16) - 1
# Number of bits used for the weight code in a two-byte entry.
SHORT_CODE_BITS = 2


class _PackedEntries:
    """A subset of each vector's entries, bit-packed with the weight code in the low bits and the term above it."""

    def __init__(self, sizes: np.ndarray, code_bits: int, dtype: DTypeLike) -> None:
        self._starts, self._stops = np.zeros((2, len(sizes)), np.int64)
        # The buffer is filled sequentially, and pages that are never written use no physical memory.
        self._values = np.empty(sizes.sum(), dtype)
        self._filled = 0
        self._bits = code_bits

    def put(
        self,
        vector_ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        codes: np.ndarray,
    ) -> None:
        offsets = self._filled + lengths_to_offsets(sizes)
        self._starts[vector_ids], self._stops[vector_ids], self._filled = (
            offsets[:-1],
            offsets[1:],
            offsets[-1],
        )
        self._values[offsets[0] : offsets[-1]] = (
            terms.astype(np.int64) << self._bits | codes
        )

    def get(
        self, vector_ids: np.ndarray, term_filter: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-vector counts, terms and codes of the entries that pass ``term_filter``."""
        starts = self._starts.take(vector_ids)
        stops = self._stops.take(vector_ids)
        values = self._values.data
        packed = b"".join(
            [values[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        )
        entries = np.frombuffer(packed, self._values.dtype)
        counts = stops - starts
        if term_filter is not None:
            (matches,) = term_filter.take(
                entries >> self._bits & SIEVE_MASK, mode="wrap"
            ).nonzero()
            entries = entries.take(matches, mode="wrap")
            counts = matches.searchsorted(counts.cumsum())
            counts[1:] = counts[1:] - counts[:-1]
        entries = entries.astype(np.int64)
        return counts, entries >> self._bits, entries & (1 << self._bits) - 1

    def close(self, frequencies: np.ndarray) -> None:
        """Release unused buffer capacity and add the term counts to ``frequencies``."""
        self._values.resize(self._filled, refcheck=False)
        for start in range(0, self._filled, POSTINGS_PER_SORT):
            np.add.at(
                frequencies,
                self._values[start : start + POSTINGS_PER_SORT] >> self._bits,
                1,
            )


class EncodedVectors:
    """Sparse vectors of the given ``sizes``, indexed by ID. Each entry packs a term and weight code into one integer.

    ``weight_fn(vector_ids, terms, codes)`` computes weights on demand, so they need not be stored. An entry with a
    small term ID and code takes only two bytes, so the most frequent terms and codes should have the lowest values.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        term_count: int,
        code_count: int,
        weight_fn: Callable[..., np.ndarray],
    ) -> None:
        self.sizes = sizes
        self.term_count = term_count
        self._weigh = weight_fn
        code_bits = code_count.bit_length()
        self._short = _PackedEntries(sizes, SHORT_CODE_BITS, np.uint16)
        self._long = _PackedEntries(
            sizes,
            code_bits,
            np.uint32 if term_count << code_bits <= 1 << 32 else np.int64,
        )

    def put(self, vector_ids: np.ndarray, terms: np.ndarray, codes: np.ndarray) -> None:
        """Store all entries of the given vectors, concatenated in order. Each vector must be written only once."""
        is_short = (terms < 1 << 16 - SHORT_CODE_BITS) & (codes < 1 << SHORT_CODE_BITS)
        offsets = lengths_to_offsets(self.sizes[vector_ids])
        for entries, (indices,) in (
            (self._short, is_short.nonzero()),
            (self._long, (~is_short).nonzero()),
        ):
            entries.put(
                vector_ids,
                np.diff(indices.searchsorted(offsets)),
                terms.take(indices),
                codes.take(indices),
            )

    def get(
        self, vector_ids: np.ndarray, term_filter: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield per-vector counts, terms and weights for the short, then the long, entries passing ``term_filter``."""
        for entries in (self._short, self._long):
            counts, terms, codes = entries.get(vector_ids, term_filter)
            yield counts, terms, self._weigh(vector_ids.repeat(counts), terms, codes)

    def close(self) -> np.ndarray:
        """Finish writing and return the number of vectors that contain each term."""
        frequencies = np.zeros(self.term_count, np.int64)
        for entries in (self._short, self._long):
            entries.close(frequencies)
        return frequencies


class _PostingLists(NamedTuple):
    """Posting list cursors for a batch of queries. Positions are in blocks, and depth is measured from ``origins``."""

    weights: np.ndarray
    ceilings: np.ndarray
    origins: np.ndarray
    unread: np.ndarray
    stops: np.ndarray


class _ScoreAccumulator:
    """Accumulates each vector's partial dot product with a query, in float32, from the postings read so far.

    Scores start at negative zero, so the sign bit shows that a vector was seen even if its contributions underflow.
    """

    def __init__(self, vector_count: int, term_count: int, k: int, skip: int) -> None:
        group_count = max(GROUPS, 2 * k)
        self._grid = np.full(
            (vector_count // group_count + 1, group_count), -0.0, np.float32
        )
        self._totals, self._k = self._grid.ravel(), k
        self._coarseness = COARSENESS * (1 + ROUNDING) ** term_count
        self._totals[vector_count] = -np.inf
        if 0 <= skip < vector_count:
            self._totals[skip] = -np.inf

    def add(self, postings: np.ndarray, query_weights: np.ndarray) -> None:
        products = _coarse_weights(postings)
        products *= query_weights
        np.add.at(self._totals, postings["place"].astype(np.int64), products)

    def close(self, max_gain: float, max_candidates: float) -> np.ndarray | None:
        """Return the IDs of vectors that could reach the top k if their score rose by ``max_gain``.

        Return None if an unseen vector could qualify or there are more than ``max_candidates`` candidates.
        """
        group_maxima = self._grid.max(axis=0)
        threshold = self._least(group_maxima, max_gain)
        if (
            threshold <= 0
            or len(groups := (group_maxima >= threshold).nonzero()[0]) > max_candidates
        ):
            return None
        rows, columns = np.divmod(
            (self._grid.take(groups, axis=1).ravel() >= threshold).nonzero()[0],
            len(groups),
        )
        scores = self._totals.take(
            candidates := rows * len(group_maxima) + groups.take(columns)
        )
        candidates = candidates[scores >= self._least(scores, max_gain)]
        return candidates if len(candidates) <= max_candidates else None

    def final(self) -> np.ndarray:
        """Return the top-k candidates once all postings have been read."""
        candidates = self.close(0, np.inf)
        return (
            np.flatnonzero(~np.signbit(self._totals))
            if candidates is None
            else candidates
        )

    def _least(self, totals: np.ndarray, max_gain: float) -> float:
        """Return the minimum score that could still reach the k-th largest of ``totals``.

        Uses a full sort because ``np.partition`` is slow when most values are equal.
        """
        return (
            float(np.sort(totals)[-self._k]) / self._coarseness
            - max_gain
            - 2 * 10.0**-DECIMALS
        )


class BlockMaxIndex:
    """Inverted index built from parallel arrays of ascending ``vector_ids``, ``terms`` and positive ``weights``.

    Each posting list is sorted by descending weight and read in blocks, so a block's first weight is its maximum.
    This bounds how much the unread postings can add to a score, so long lists of low-weight terms are mostly skipped.
    The few candidates that remain after pruning are then scored exactly.
    """

    def __init__(
        self, vector_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        codebook, codes = np.unique(weights, return_inverse=True)
        sizes = np.bincount(vector_ids)
        encoded = EncodedVectors(
            sizes,
            int(terms.max(initial=0)) + 1,
            len(codebook),
            lambda *args: codebook[args[-1]],
        )
        encoded.put(np.arange(len(sizes)), terms, codes)
        self._invert(encoded)

    @classmethod
    def of_coded(cls, vectors: EncodedVectors) -> BlockMaxIndex:
        """Index vectors too numerous to hold uncompressed. Uses six to eight bytes per entry, including the vectors."""
        index = cls.__new__(cls)
        index._invert(vectors)
        return index

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the ``k`` vectors with the largest positive dot products, excluding ``skip``.

        Ties are broken by lowest vector ID.
        """
        return next(
            self.nearest_to_each(
                lengths_to_offsets([len(terms)]), terms, weights, k, np.array([skip])
            )
        )

    def nearest_to_each(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        skip_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :meth:`nearest` result for each query delimited by ``offsets``, batching queries for speed."""
        (valid_indices,) = ((terms < len(self._maxima)) & (weights > 0)).nonzero()
        offsets = valid_indices.searchsorted(offsets)
        for batch_start in range(0, len(skip_ids), QUERIES_PER_PASS):
            batch_offsets = offsets[batch_start : batch_start + QUERIES_PER_PASS + 1]
            indices = valid_indices[batch_offsets[0] : batch_offsets[-1]]
            batch_terms = terms.take(indices).astype(np.int64)
            batch_weights = weights.take(indices).astype(float)
            candidates = self._contenders(
                np.diff(batch_offsets),
                batch_terms,
                batch_weights,
                k,
                skip_ids[batch_start:],
            )
            for vector_ids, (start, stop) in zip(
                candidates, pairwise((batch_offsets - batch_offsets[0]).tolist())
            ):
                yield self._best(
                    vector_ids, batch_terms[start:stop], batch_weights[start:stop], k
                )

    def _invert(self, vectors: EncodedVectors) -> None:
        sizes = vectors.close()
        vector_count = len(vectors.sizes)
        self._vectors, self._mean_size = vectors, sizes.sum() / max(vector_count, 1)
        sizes = -(-sizes // BLOCK)
        self._term_bounds = lengths_to_offsets(sizes)
        self._blocks = np.zeros(
            (sizes.sum(), BLOCK),
            [("place", np.min_scalar_type(vector_count)), ("half", np.uint16)],
        )
        # Pad the last block of each list with zero-weight postings for a sentinel ID one past the last vector.
        self._blocks["place"] = vector_count
        self._deal_postings()
        self._sort_postings(BLOCK * sizes[sizes > 0])
        self._maxima = np.zeros(len(sizes), np.float32)
        self._maxima[sizes > 0] = self._maxima_of(self._term_bounds[:-1][sizes > 0])
        self._query = np.zeros(len(sizes))

    def _deal_postings(self) -> None:
        """Append each entry to its term's posting list, processing the vectors in batches."""
        write_offsets = BLOCK * self._term_bounds[:-1]
        for low, high in _iter_sort_batches(self._vectors.sizes):
            for counts, terms, weights in self._vectors.get(np.arange(low, high)):
                postings = np.empty(len(terms), self._blocks.dtype)
                postings["place"] = np.arange(
                    low, high, dtype=postings["place"].dtype
                ).repeat(counts)
                postings["half"] = (
                    weights.astype(np.float32, copy=False).view(np.uint32) >> 16
                )
                (keys := terms << 32 | np.arange(len(terms))).sort()
                offsets = flags_to_offsets(changes(terms := keys >> 32))
                terms = terms.take(offsets[:-1])
                lengths = np.diff(offsets)
                write_offsets[terms] = (starts := write_offsets.take(terms)) + lengths
                self._blocks.ravel()[ranges(starts, lengths)] = postings.take(
                    keys & 0xFFFFFFFF
                )

    def _sort_postings(self, sizes: np.ndarray) -> None:
        offsets = lengths_to_offsets(sizes)
        id_bits = len(self._vectors.sizes).bit_length()
        for low, high in _iter_sort_batches(sizes):
            batch = self._blocks.ravel()[offsets[low] : offsets[high]]
            (
                keys := (
                    lengths_to_parent_indices(sizes[low:high]) << 16 | ~batch["half"]
                )
                << id_bits
                | batch["place"]
            ).sort()
            batch["place"], batch["half"] = keys & (1 << id_bits) - 1, ~(
                keys >> id_bits
            ).astype(np.uint16)

    def _contenders(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        skip_ids: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each query's top-k candidates, reading blocks until few enough remain to score exactly."""
        cursors = self._term_bounds.take(terms)
        stops = self._term_bounds[1:].take(terms)
        posting_lists = _PostingLists(
            weights,
            weights * self._maxima.take(terms),
            cursors - HEAD_START / BLOCK,
            cursors,
            stops,
        )
        queries, budgets = (
            np.arange(len(sizes)),
            FIRST_POSTINGS + POSTINGS_PER_TERM * sizes,
        )
        candidates = [np.empty(0, np.int64)] * len(sizes)
        pending = {}
        is_active = (
            np.diff(
                np.flatnonzero(posting_lists.ceilings > 0).searchsorted(
                    lengths_to_offsets(sizes)
                )
            )
            > 0
        )
        while is_active.any():
            is_active_term = is_active.repeat(sizes)
            posting_lists = _PostingLists(
                *(column[is_active_term] for column in posting_lists)
            )
            queries, sizes, budgets = (
                queries[is_active],
                sizes[is_active],
                budgets[is_active],
            )
            passes = self._open(posting_lists, sizes, budgets)
            budgets = np.maximum(budgets, np.minimum(2 * budgets, POSTINGS_PER_SORT))
            # Up to this many candidates, exact scoring is cheaper than another pass.
            limits = (
                k + POSTING_COST * (budgets + PASS_COST) / self._mean_size
            ).tolist()
            for query, size, limit, (postings, query_weights, max_gain) in zip(
                queries, sizes.tolist(), limits, passes
            ):
                accumulator = pending.pop(query, None) or _ScoreAccumulator(
                    len(self._vectors.sizes), size, k, skip_ids[query]
                )
                accumulator.add(postings, query_weights)
                candidates[query] = (
                    accumulator.close(max_gain, limit)
                    if max_gain
                    else accumulator.final()
                )
                if candidates[query] is None:
                    pending[query] = accumulator
            is_active = np.array([query in pending for query in queries])
        return candidates

    def _open(
        self, posting_lists: _PostingLists, sizes: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple]:
        """Advance ``posting_lists`` in place, reading more blocks from lists with higher upper bounds.

        For each query, yield the postings read, their query weights and the maximum score gain from unread postings.
        """
        weights, upper_bounds, origins, cursors, stops = posting_lists
        offsets = lengths_to_offsets(sizes)
        # Weights are roughly inversely proportional to depth, so this allocation reduces the upper bounds the most.
        quotas = np.sqrt(upper_bounds * (cursors - origins))
        quotas *= (budgets / BLOCK / np.add.reduceat(quotas, offsets[:-1])).repeat(
            sizes
        )
        (selected,) = (quotas > 0.5).nonzero()
        starts = cursors.take(selected)
        ends = stops.take(selected)
        query_weights = weights.take(selected)
        lengths = np.minimum(
            np.rint(quotas.take(selected)).astype(np.int64), ends - starts
        )
        cursors[selected] = next_blocks = starts + lengths
        upper_bounds[selected] = (
            query_weights * self._maxima_of(next_blocks) * (next_blocks < ends)
        )

        blocks = ranges(starts, lengths)
        query_weights = query_weights.astype(np.float32)
        list_offsets = selected.searchsorted(offsets)
        max_gains = np.add.reduceat(upper_bounds, offsets[:-1]).tolist()
        block_offsets = lengths_to_offsets(lengths).take(list_offsets).tolist()
        lengths = BLOCK * lengths
        for (low, high), (start, stop), max_gain in zip(
            pairwise(list_offsets.tolist()), pairwise(block_offsets), max_gains
        ):
            postings = self._blocks.take(blocks[start:stop], axis=0).ravel()
            yield postings, query_weights[low:high].repeat(lengths[low:high]), max_gain

    def _maxima_of(self, blocks: np.ndarray) -> np.ndarray:
        return _coarse_weights(self._blocks.take(BLOCK * blocks, mode="clip"))

    def _best(
        self, vector_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Score the candidates exactly and return the top k. False positives from the term filter get zero weight."""
        scores = np.zeros(len(vector_ids))
        term_filter = np.zeros(SIEVE_MASK + 1, bool)
        term_filter[terms & SIEVE_MASK], self._query[terms] = True, weights
        for start in range(0, len(vector_ids), VECTORS_PER_PRODUCT):
            batch = slice(start, start + VECTORS_PER_PRODUCT)
            for counts, matched_terms, vector_weights in self._vectors.get(
                vector_ids[batch], term_filter
            ):
                (nonempty,) = counts.nonzero()
                offsets = (counts.cumsum() - counts).take(nonempty)
                scores[batch][nonempty] += np.add.reduceat(
                    self._query.take(matched_terms, mode="wrap") * vector_weights,
                    offsets,
                )
        self._query[terms] = 0
        scores = scores.round(DECIMALS)
        top_k = (-scores).argsort(kind="stable")[:k]
        return vector_ids[top_k], scores[top_k]


def _coarse_weights(postings: np.ndarray) -> np.ndarray:
    bits = postings["half"].astype(np.uint32)
    bits <<= 16
    return bits.view(np.float32)


def _iter_sort_batches(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges that batch consecutive lists into about ``POSTINGS_PER_SORT`` postings each."""
    return pairwise(
        flags_to_offsets(
            changes(lengths_to_offsets(sizes)[:-1] // POSTINGS_PER_SORT)
        ).tolist()
    )
